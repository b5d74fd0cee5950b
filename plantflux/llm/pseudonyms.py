"""Format-preserving pseudonyms for personal numbers, dates and addresses, as plain Spark SQL expressions.

A keyed Feistel permutation maps each value to another of the same format, so equal values stay
equal across documents and whoever holds the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tried once per word, or right behind the last match, so that long words take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{24,64}(?![0-9A-Za-z])"
OTHERS = "|".join([EMAIL, ADDRESS, DATE, SOCIAL, IBAN, SECRET])
# The usual groupings of a card, one that begins like them but is longer, and any other.
CARD = r"(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
LONG_CARD = r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}(?!\d)"
ANY_CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
# Numbers in a row, where a card may stand beside an expiry date, a security code or an amount.
NUMBERS = rf"(?<!\d)(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{OTHERS})\d++)*+"
# The North American grouping, then any other up to the next personal value.
PHONE = (r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|"
         rf"\+[1-9](?:(?: ?\(|\)[ ./-]?|[ ./-])?(?!(?<!\d)(?:{OTHERS}|{CARD}))\d){{7,14}}(?!\d)")
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Without a country code: the North American grouping, and numbers that begin with a trunk zero.
AMERICAN = r"(?<![\d.,/-])(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[.-])[2-9]\d{2}[.-]\d{4}(?![\d/-]|[.,]\d)"
TRUNK = (r"(?<![\d.,/-])(?:0[1-9](?:[ .-]\d{2}){4}|\(0[1-9]\d{1,3}\) ?\d{3,4}[ -]?\d{3,4}|0[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4})"
         r"(?![\d/-]|[.,]\d)")
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, PHONE, SOCIAL, IBAN, SECRET, NUMBERS, AMERICAN, TRUNK])

ROUNDS = 8
# Days from 1900-01-01 to 2100-01-01, as 150 * 487.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 150, 487
TRIAL_KEY = "trial key, set your own"  # of the jobs over trial tables only


def _round_value(key: str, kind: str, i: Column, half: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str,
            undo: bool = False) -> Column:
    """Permute pairs (high, low) with high < high_size and low < low_size; returns a struct of both."""
    def step(pair: Column, i: Column) -> Column:
        def moved(half: Column, other: Column, size: Column) -> Column:
            by = F.pmod(_round_value(key, kind, i, other), size)
            return F.pmod(half - by if undo else half + by, size)

        odd = i % 2 == 1
        return F.struct(F.when(odd, moved(pair["high"], pair["low"], high_size)).otherwise(pair["high"]).alias("high"),
                        F.when(odd, pair["low"]).otherwise(moved(pair["low"], pair["high"], low_size)).alias("low"))

    order = range(ROUNDS, 0, -1) if undo else range(1, ROUNDS + 1)
    start = F.struct(high.cast("bigint").alias("high"), low.cast("bigint").alias("low"))
    return F.aggregate(F.array(*map(F.lit, order)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def permute_digits(digits: Column, key: str, kind: str, undo: bool = False) -> Column:
    """Permute a string of 2 to 36 digits among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = [F.pow(F.lit(10.0), n).cast("bigint") for n in (half, rest)]
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), *size, key, kind, undo)
    return _let(pair, lambda p: F.concat(F.lpad(p["high"].cast("string"), half, "0"),
                                         F.lpad(p["low"].cast("string"), rest, "0")))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn; everything else stays in place."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substring(digits, done["next"], F.lit(1)))
                                 .otherwise(char)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put,
                       lambda done: done["text"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str, undo: bool) -> Column:
    """All digits but the last are permuted, and the check digit follows."""
    body = _let(_digits(value), lambda d: permute_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card", undo))
    ten = F.array(*[F.lit(str(i)) for i in range(10)])
    whole = _let(body, lambda b: F.concat(b, F.filter(ten, lambda c: F.call_function("luhn_check", F.concat(b, c)))[0]))
    return _let(whole, lambda w: _refill(value, w))


def _split(value: Column, pattern: str) -> Column:
    """What lies before the first match, the match, what lies between it and the next, and so on."""
    pairs = F.zip_with(F.split(value, pattern, -1), F.regexp_extract_all(value, F.lit(pattern), F.lit(0)),
                       lambda between, match: F.array(between, match))
    return F.filter(F.flatten(pairs), lambda part: part.isNotNull())


def _split_cards(numbers: Column) -> Column:
    """Numbers in a row, split like ``_split`` at what may be cards.

    Wherever a number begins, the usual groupings that pass the Luhn check are cards. Only what they
    leave is read in any other grouping.
    """
    def card(begin: Column) -> Column:
        return F.coalesce(*[_let(F.regexp_extract(begin, f"^{form}", 0), lambda c: F.when(
            F.call_function("luhn_check", _digits(c)), c)) for form in (CARD, LONG_CARD)])

    def cut(done: Column, found: Column) -> Column:
        at = F.instr(done["rest"], found)
        return F.when(at > 0, F.struct(
            F.concat(done["parts"], F.array(F.substring(done["rest"], F.lit(1), at - 1), found)).alias("parts"),
            F.substring(done["rest"], at + F.length(found), F.length(done["rest"])).alias("rest"))).otherwise(done)

    begins = F.regexp_extract_all(numbers, F.lit(r"(?<!\d)(?=(\d[\d -]{12,23}))"), F.lit(1))
    cards = F.filter(F.transform(begins, card), lambda c: c.isNotNull())
    parts = F.aggregate(cards, F.struct(F.array().cast("array<string>").alias("parts"), numbers.alias("rest")), cut,
                        lambda done: F.concat(done["parts"], F.array(done["rest"])))
    return F.flatten(F.transform(parts, lambda p, i: F.when(i % 2 == 1, F.array(p)).otherwise(_split(p, ANY_CARD))))


def _phone(value: Column, key: str, undo: bool) -> Column:
    """All digits after the country code are permuted."""
    return _let(_digits(value), lambda d: _let(F.regexp_extract(d, COUNTRY, 0), lambda c: _refill(value, F.concat(
        c, permute_digits(F.substring(d, F.length(c) + 1, F.length(d)), key, "phone", undo)))))


def _trunk(value: Column, key: str, undo: bool) -> Column:
    """All digits after the zero and the next one are permuted."""
    return _let(_digits(value), lambda d: _refill(value, F.concat(F.substring(d, 1, 2), permute_digits(
        F.substring(d, F.lit(3), F.length(d)), key, "trunk", undo))))


def _american(value: Column, key: str, undo: bool) -> Column:
    """Area and exchange stay within 200 to 999, as those of all such numbers."""
    part = lambda d, at, n: F.substring(d, at, n).cast("bigint")
    pair = _let(_digits(value), lambda d: feistel((part(d, 1, 3) - 200) * 800 + part(d, 4, 3) - 200, part(d, 7, 4),
                                                  F.lit(640_000), F.lit(10_000), key, "american", undo))
    return _let(pair, lambda p: _refill(value, F.concat(
        (F.floor(p["high"] / 800) + 200).cast("string"), (p["high"] % 800 + 200).cast("string"),
        F.lpad(p["low"].cast("string"), 4, "0"))))


def _social_parts(value: Column) -> Column:
    return F.transform(F.split(value, "-"), lambda p: p.cast("bigint"))


def _social_exists(value: Column) -> Column:
    """Areas 000, 666 and from 900 on, group 00 and serial 0000 are never issued."""
    return _let(_social_parts(value), lambda p: p[0].between(1, 899) & (p[0] != 666) & (p[1] > 0) & (p[2] > 0))


def _social(value: Column, key: str, undo: bool) -> Column:
    """Another number that could be issued: 898 areas, 99 groups and 9999 serials."""
    pair = _let(_social_parts(value), lambda p: feistel(
        (p[0] - F.when(p[0] > 666, 2).otherwise(1)) * 99 + p[1] - 1, p[2] - 1, F.lit(898 * 99), F.lit(9999), key,
        "social", undo))
    area = lambda p: _let(F.floor(p["high"] / 99), lambda a: a + F.when(a >= 665, 2).otherwise(1))
    return _let(pair, lambda p: F.concat_ws("-", F.lpad(area(p).cast("string"), 3, "0"), F.lpad(
        (p["high"] % 99 + 1).cast("string"), 2, "0"), F.lpad((p["low"] + 1).cast("string"), 4, "0")))


def _remainder(account: Column) -> Column:
    """An account number, letters read as 10 to 35, modulo 97."""
    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), (rest * 10 + char.cast("int")) % 97).otherwise(
            (rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _iban_exists(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "))
    return _let(plain, lambda v: _remainder(F.concat(F.substring(v, F.lit(5), F.length(v)), F.substring(v, 1, 4))) == 1)


def _iban(value: Column, key: str, undo: bool) -> Column:
    """The account's digits are permuted; country and letters stay, and new check digits follow from them."""
    country = F.substring(value, 1, 2)
    account = F.substring(value, F.lit(5), F.length(value))
    new = _let(_digits(account), lambda d: _refill(account, F.when(
        F.length(d) >= 2, permute_digits(d, key, "iban", undo)).otherwise(d)))
    return _let(new, lambda a: F.concat(country, F.lpad((98 - _remainder(F.concat(
        F.replace(a, F.lit(" ")), country, F.lit("00")))).cast("string"), 2, "0"), a))


def _address(value: Column, key: str, undo: bool) -> Column:
    part = lambda a, i: a[i].cast("bigint")
    pair = _let(F.split(value, r"\."), lambda a: feistel(part(a, 0) * 256 + part(a, 1), part(a, 2) * 256 + part(a, 3),
                                                         F.lit(65536), F.lit(65536), key, "address", undo))
    return _let(pair, lambda p: F.concat_ws(".", *[x.cast("string") for x in (
        F.floor(p["high"] / 256), p["high"] % 256, F.floor(p["low"] / 256), p["low"] % 256)]))


def _as_date(value: Column) -> Column:
    """ISO dates and month/day/year, else day/month/year; null if there is no such day from 1900 to 2099."""
    day = F.coalesce(*[F.try_to_date(value, f) for f in ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")])
    return F.when(F.year(day).between(1900, 2099), day)


def _date(value: Column, key: str, undo: bool) -> Column:
    number = F.datediff(_as_date(value), F.lit(FIRST_DAY).cast("date"))
    pair = feistel(F.floor(number / DAY_LOW), number % DAY_LOW, F.lit(DAY_HIGH), F.lit(DAY_LOW), key, "date", undo)
    day = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["high"] * DAY_LOW + p["low"]).cast("int")))
    month_first = F.try_to_date(value, "M/d/yyyy").isNotNull()

    def slashed(d: Column) -> Column:
        def wide(number: Column, at: int) -> Column:  # zeros up to the width that was there
            width = F.length(F.split(value, "/")[at])
            return F.when(number < 10, F.lpad(number.cast("string"), width, "0")).otherwise(number.cast("string"))

        month, day = F.month(d), F.day(d)
        return F.concat_ws("/", wide(F.when(month_first, month).otherwise(day), 0),
                           wide(F.when(month_first, day).otherwise(month), 1), F.year(d).cast("string"))

    return _let(day, lambda d: F.when(value.contains("-"), F.date_format(d, "yyyy-MM-dd")).otherwise(slashed(d)))


def _token(value: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit("token"), value), 256)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of one personal value; null if it fails validation and stays as it is.

    Cards must pass the Luhn check and account numbers theirs, addresses have parts up to 255, dates exist and
    social security numbers could be issued; pseudonyms do so too. Slash dates keep their zeros; where a part
    of one digit got two, ``undo`` writes it with a zero. E-mail names and hexadecimal secrets have no number format:
    keyed digests replace them, which ``undo`` leaves.
    """
    name = F.concat(F.lit("u"), F.substring(_token(F.lower(value), key), 1, 14), F.lit("@"),
                    F.substring_index(value, "@", -1))
    return (F.when(value.contains("@"), F.lit(None) if undo else name)
            .when(value.rlike(f"^{ADDRESS}$"), F.when(F.forall(F.split(value, r"\."), lambda p: p.cast("int") < 256),
                                                      _address(value, key, undo)))
            .when(value.rlike(f"^{DATE}$"), F.when(_as_date(value).isNotNull(), _date(value, key, undo)))
            .when(value.startswith("+"), _phone(value, key, undo))
            .when(value.rlike(f"^{SOCIAL}$"), F.when(_social_exists(value), _social(value, key, undo)))
            .when(value.rlike(f"^{IBAN}$") & _iban_exists(value), _iban(value, key, undo))
            .when(value.rlike(f"^(?:{AMERICAN})$"), _american(value, key, undo))
            .when(value.rlike(f"^(?:{TRUNK})$"), _trunk(value, key, undo))
            .when(value.rlike(f"^{SECRET}$"), F.lit(None) if undo else F.substring(_token(value, key), F.lit(1),
                                                                               F.length(value)))
            .when(F.call_function("luhn_check", _digits(value)), _card(value, key, undo)))


def pseudonymise(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """Replace personal values in whole texts by pseudonyms and count them in ``n_replaced``.

    E-mail addresses, IPv4 addresses, dates, phone numbers, social security numbers, payment cards, international
    account numbers and hexadecimal secrets are replaced; what fails validation stays. Phone numbers without a country
    code count if they are grouped as in North America or begin with a zero. Null texts stay null. All other columns
    pass through (an ``n_replaced`` among them is replaced). Whoever knows ``key`` can undo the pseudonyms.

    Where a card stands in a row of numbers that can be read as another card too, ``undo`` may take
    the wrong one.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col("text")

    def replaced(value: Column) -> Column:
        parts = F.when(value.rlike(r"^(?=\d(?:[ -]?\d){12})[\d -]+$"), _split_cards(value)).otherwise(F.array(F.lit(""), value))
        return F.transform(parts, lambda p, i: F.struct(
            p.alias("old"), F.when(i % 2 == 1, pseudonym(p, key, undo)).alias("new")))

    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), replaced)
    # Texts without a digit or an at sign hold none of the formats and skip the search.
    maybe = docs.withColumn("n_replaced", F.when(text.rlike("[0-9@]"), found))
    values = F.col("n_replaced")
    parts = F.zip_with(F.split(text, PERSONAL, -1), values, lambda between, v: F.concat(
        between, F.coalesce(F.array_join(F.transform(v, lambda p: F.coalesce(p["new"], p["old"])), ""), F.lit(""))))
    return (maybe.withColumn("text", F.when(F.size(values) > 0, F.array_join(parts, "")).otherwise(text))
            .withColumn("n_replaced", F.coalesce(F.size(F.filter(
                F.flatten(values), lambda p: p["new"].isNotNull())), F.lit(0))))


def hide_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and, where there is such a column, ``n_chars`` to match."""
    out = pseudonymise(docs, key).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal values replaced: ``doc_id``, ``text`` and ``n_replaced``.

    Set the key in ``spark.plantflux.pseudonymKey``.
    """
    key = spark.conf.get("spark.plantflux.pseudonymKey", TRIAL_KEY)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymise(docs, key).select("doc_id", "text", "n_replaced")
