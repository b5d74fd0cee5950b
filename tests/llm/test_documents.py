"""Operators over documents against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantflux.llm import exact_dedup, near_dedup, packing, passages, pseudonyms, quality, sampling, tokens, toxicity
from plantflux.llm.components import components
from plantflux.llm.words import drawn, ngrams, same_text, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long, score string, row int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rnd.choice(words) for _ in range(120)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "Ünï CODE", 4: "Ünï code", 5: "ünï code", 6: "one"}
    for i in range(10, 40):
        out[i] = " ".join(rnd.choice(words) for _ in range(rnd.choice([1, 4, 5, 13, 60])))
    for i in range(40, 60):  # near copies with up to four changed words
        copy = list(base)
        for _ in range(i % 5):
            copy[rnd.randrange(len(copy))] = "changed"
        out[i] = " ".join(copy)
    for i in range(60, 66):
        out[i] = "\n".join([f"own{i}", " ".join(base[20:20 + 10 + i - 60]), "x y z"])
    out[70], out[71] = out[12], (out[12] or "").upper()
    out[80] = " ".join(base * 60)
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0, 1, "s", 2) for i, t in texts().items()]
    return spark.createDataFrame([*rows, (None, "one", None, None, None, None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("digest", [lambda t: F.sha2(t, 256), lambda t: F.lit("all alike")])
def test_exact_duplicates(docs, empty, digest):
    got = by_id(exact_dedup.exact_duplicates(docs, digest=digest))
    groups: dict[str, list[int]] = {}
    for i, t in [*texts().items(), (-1, "one")]:
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            row = got[None if i < 0 else i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] in (hashlib.sha256(text.encode()).hexdigest(), "all alike")
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_duplicates(docs, empty):
    sets = {}
    for i, t in texts().items():
        w = WORD.findall((t or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low = min(component[a], component[b])
                    changed |= component[a] != low or component[b] != low
                    component[a] = component[b] = low
    got = by_id(near_dedup.near_duplicates(docs))
    assert got.pop(None)["component_id"] is None
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == \
        {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = by_id(near_dedup.near_duplicates(docs))
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 3)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    assert by_id(near_dedup.near_duplicates(docs)) == whole


def test_chains_across_blocks_stay_whole(spark):
    """Each made-up text differs from the next in two words, so only neighbours in the chain are similar."""
    words = [f"w{i}" for i in range(140)]
    rows = [(1, " ".join(words[:100]))]
    for k in range(1, 40):
        words = words[2:] + [f"n{k}", f"m{k}"]
        rows.append(((k * 37) % 40 * 100 + 1, " ".join(words[:100])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edges = near_dedup.links(docs.select("doc_id", F.lit("all").alias("k"), F.lit(1).alias("weight")), "k", 3, 10,
                             docs, near_dedup._confirmed)
    assert {r["component"] for r in components(edges).collect()} == {1} and components(edges).count() == 40


def test_long_passages_are_cut_without_loss(monkeypatch):
    rnd = random.Random(1)
    base = [f"w{rnd.randrange(500)}" for _ in range(300)]
    texts = [" ".join(w) for w in (base, ["a", *base[10:200], "b"], base[5:90])]
    docs = pa.table({"doc_id": [1, 2, 3], "text": texts})
    words = split_words(docs.column("text"))
    keys, inside = ngrams(words.hashes, passages.WINDOW), same_text(words.first, passages.WINDOW)
    keys, begins = np.unique(keys[inside], return_index=True)
    first = words.owner()[:len(inside)][inside][begins] + 1
    shared = pa.table({"keys": [keys.tobytes()], "first": [first.astype(np.int64).tobytes()]})
    whole = passages._cleaned(docs, shared)
    monkeypatch.setattr(passages, "RUN_WINDOWS", 7)
    assert passages._cleaned(docs, shared).equals(whole)
    assert whole.column("n_removed").to_pylist() == [0, 190, 85]


def test_repeated_passages(docs, empty):
    got = by_id(passages.remove_repeated_passages(docs))
    words = {i: WORD.findall(t or "") for i, t in sorted(texts().items())}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        gone = np.zeros(len(w), dtype=bool)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone[k:k + 13] = True
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), int(gone.sum()), kept)
    assert sum(r["n_removed"] for r in got.values()) > 1000 and got[None]["kept_text"] == "one"
    assert passages.remove_repeated_passages(empty).count() == 0


def test_equal_neighbours_of_one_passage(spark):
    text = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)
    got = by_id(passages.remove_repeated_passages(docs))
    assert [got[i]["n_removed"] for i in (1, 2)] == [0, 13]


def test_packing(docs, empty):
    encoding = tokens.load_encoding(tokens.default_file())
    pieces = sorted(packing.pack_documents(docs).where("doc_id IS NOT NULL").collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, t in texts().items():
        ids, at = np.append(tokens.encode(encoding, t or ""), 0).astype("<u4"), 0
        for r in (r for r in pieces if r["doc_id"] == i):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids"] == ids[r["start"]:at].tobytes()
        assert at == len(ids)
    assert packing.pack_documents(empty).count() == 0


def test_ids_equal_those_of_the_tokenizer():
    theirs, ours = Tokenizer.from_file(tokens.default_file()), tokens.load_encoding(tokens.default_file())
    rnd = random.Random(8)
    odd = "aZ 09\n\t\r\u00a0\u2003'sll.,!?-_é한字🙂\u0301\u200d\x00\u0660٣Ⅷ"
    for text in [*(t or "" for t in texts().values()), *("".join(rnd.choices(odd, k=rnd.randrange(60))) for _ in range(3000))]:
        assert tokens.encode(ours, text).tolist() == theirs.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("parts, runs, total", [(10, 10, 10_007), (10, 3, 3_500), (7, 1, 5), (1, 1, 9), (13, 12, 12_300)])
def test_runs_lie_evenly_in_parts(parts, runs, total):
    for first in range(parts):
        held = [0] * parts
        for k in range(runs):
            held[(first + k * parts // runs) % parts] += (k + 1) * total // runs - k * total // runs
        assert [packing.taken_before(p, parts, first, runs, total) for p in range(parts + 1)] == [
            sum(held[:p]) for p in range(parts + 1)]


def test_every_part_holds_every_source(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_TOKENS", 40_000)
    source = F.when(F.col("id") % 25 == 0, "rare").when(F.col("id") % 3 == 0, "some").otherwise("most")
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), source.alias("source"),
                                    F.repeat(F.lit("word "), 200).alias("text")).repartition(3)
    rows = packing.pack_documents(docs).groupBy(F.shiftright("sequence_id", 32).alias("part"), "source").agg(
        F.sum("length").alias("n")).collect()
    total, parts = sum(r["n"] for r in rows), {r["part"] for r in rows}
    assert total == 1500 * 202 or total == 1500 * 201
    for name in ("rare", "some", "most"):
        held = [r["n"] for r in rows if r["source"] == name]
        assert len(held) == len(parts) == 8 and max(held) - min(held) <= 1


def test_packed_query_sums_the_ids_up(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = packing.packed_documents(docs.sparkSession, str(tmp_path)).where("doc_id = 6").first()
    ids = np.append(tokens.encode(tokens.load_encoding(tokens.default_file()), "one"), 0).astype("<u4")
    assert (got["length"], got["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_windows_hold_sources_in_their_share():
    from collections import deque
    size = {"a": 60_000, "b": 30_000, "c": 10_000}
    queues = {s: deque([[k, 0, 500] for k in range(n // 500)]) for s, n in size.items()}
    share = {s: n / 100_000 for s, n in size.items()}
    filled: dict[int, dict[str, int]] = {}
    for source, _, _, n, window, offset in packing.fill_windows(queues, share, dict.fromkeys(size, 0.0)):
        assert offset == sum(filled.get(window, {}).values())
        filled.setdefault(window, dict.fromkeys(size, 0))[source] += n
    assert all(sum(w.values()) == 1024 for k, w in filled.items() if k < len(filled) - 1)
    for s in size:  # what is owed never grows beyond a piece or two
        owed = np.cumsum([share[s] * 1024 - filled[k][s] for k in range(len(filled) - 3)])
        assert abs(owed).max() < 1024


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made-up personal data.
    rows = [(1, "pay 4111 1111 1111 1111 or 4111111111111112, +1 (017) 555-7713; a.b@mail.example.com!"),
            (2, "4111-1111-1111-1111 on 2001-02-28, not 2001-02-30, from 10.2.3.255 not 10.2.3.256 id 123-45-6789"),
            (3, None), (4, ""), (5, "no data at all")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_replaced int")
    out = pseudonyms.pseudonymise(docs, "k")
    got = by_id(out)
    one, two = got[1]["text"], got[2]["text"]
    card = re.search(r"pay (\d{4} \d{4} \d{4} \d{4}) or 4111111111111112", one)[1]
    assert card != "4111 1111 1111 1111" and card.replace(" ", "-") in two
    assert re.search(r", \+1 \(\d{3}\) \d{3}-\d{4}; u\w{14}@mail\.example\.com!$", one) and "7713" not in one
    assert re.search(r"on \d{4}-\d\d-\d\d, not 2001-02-30, from [\d.]+ not 10\.2\.3\.256 id \d{3}-\d\d-\d{4}$", two)
    assert [got[i]["n_replaced"] for i in range(1, 6)] == [3, 4, 0, 0, 0]
    assert got[3]["text"] is None and got[5]["text"] == "no data at all"
    assert by_id(pseudonyms.pseudonymise(out, "k", undo=True))[2]["text"] == rows[1][1]


def test_cards_beside_other_numbers(spark):
    # Made-up texts around card numbers reserved for tests.
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    rows = [f"{card} 12/26", f"{card} 123", f"2026 {card}", f"12 34 56 78 {card} 9", f"{amex} 12/26 1234",
            f"4111111111111111 99 {amex}", f"{card} {card}", f"{card} 2001-02-28", f"{card} 123-45-6789",
            "4111 1111 1111 1112 123", "6304 1000 0000 0000 009"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "k")
    got = by_id(out)
    assert [got[i]["n_replaced"] for i in range(len(rows))] == [1, 1, 1, 1, 1, 2, 2, 2, 2, 0, 1]
    for i, text in enumerate(rows):
        new = got[i]["text"]
        assert re.sub(r"\d", "9", new)[:len(card)] == re.sub(r"\d", "9", text)[:len(card)]
        assert i > 8 or not any(c in new for c in (card, amex, card.replace(" ", "")))
    hidden = got[0]["text"][:19]
    assert got[0]["text"] == f"{hidden} 12/26" and got[1]["text"] == f"{hidden} 123"
    assert got[2]["text"] == f"2026 {hidden}" and got[3]["text"] == f"12 34 56 78 {hidden} 9"
    assert got[6]["text"] == f"{hidden} {hidden}" and got[9]["text"] == rows[9]
    back = by_id(pseudonyms.pseudonymise(out, "k", undo=True))
    assert [back[i]["text"] for i in (0, 1, 7, 8)] == [rows[i] for i in (0, 1, 7, 8)]


def test_formats_are_kept_and_undone(spark):
    # Made-up personal data.
    rows = ["01/02/2001", "1/2/2001", "25/12/2001", "123-45-6789", "899-99-9999", "DE89 3704 0044 0532 0130 00",
            "GB82WEST12345698765432", "212-555-0123", "(415) 555-0199", "030 1234567", "01 23 45 67 89", "(0221) 123 4567"]
    stay = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000", "DE88 3704 0044 0532 0130 00",
            "1.234-555-0123", "112-555-0123", "20.30.40", "0.123 4567"]
    docs = spark.createDataFrame(list(enumerate(rows + stay)), "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "k")
    new, back = by_id(out), by_id(pseudonyms.pseudonymise(out, "k", undo=True))
    for i, text in enumerate(rows):
        assert new[i]["n_replaced"] == 1 and new[i]["text"] != text, text
        if i != 1:  # a part of one digit may get two
            assert re.sub(r"\d", "9", new[i]["text"]) == re.sub(r"\d", "9", text)
            assert back[i]["text"] == text
    assert [new[i]["text"] for i in range(len(rows), len(rows + stay))] == stay
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(docs, "")


def test_pseudonyms_of_very_long_words(spark):
    # Made-up texts: one word of a million letters, and many at signs.
    rows = [(1, "a" * 1_000_000), (2, "ACGT" * 250_000 + " a.b@example.com"), (3, "a@" * 100_000), (4, "a-" * 300_000 + "@b")]
    out = by_id(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k"))
    assert [out[i]["n_replaced"] for i in (1, 2, 3, 4)] == [0, 1, 0, 0]


def test_phone_numbers_in_other_groupings(spark):
    # Made-up phone numbers.
    rows = ["+33 1 23 45 67 89", "+33123456789", "+49 30 1234567", "+49 (30) 123-4567", "+45 12 34 56 78",
            "+44 20 7946 0958 2001-02-28", "+33 1 23 45 67 89 4111 1111 1111 1111", "+12 345 and +1.5"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "k")
    got = by_id(out)
    assert [got[i]["n_replaced"] for i in range(len(rows))] == [1, 1, 1, 1, 1, 2, 2, 0]
    digits = [re.sub(r"\D", "", got[i]["text"]) for i in range(len(rows))]
    assert digits[0] == digits[1] != "33123456789" and digits[2] == digits[3] != "49301234567"
    assert [d[:2] for d in digits[:7]] == ["33", "33", "49", "49", "45", "44", "33"]
    assert [r["text"] for r in by_id(pseudonyms.pseudonymise(out, "k", undo=True)).values()] == rows


def test_feistel_is_a_permutation(spark):
    pair = pseudonyms.feistel(F.floor(F.col("id") / 487), F.col("id") % 487, F.lit(150), F.lit(487), "k", "date")
    got = spark.range(150 * 487).select((pair["high"] * 487 + pair["low"]).alias("to"))
    assert got.agg(F.count_distinct("to"), F.min("to"), F.max("to")).first() == (73050, 0, 73049)


def test_sampled_pieces_decode_and_repeat(docs, empty):
    odd = docs.withColumn("text", F.concat("text", F.lit("  two  spaces\n▁ 😀\t日本")))
    first = by_id(sampling.sample_pieces(odd))
    assert all(r["lossless"] for r in first.values())
    assert by_id(sampling.sample_pieces(odd.repartition(2))) == first
    assert by_id(sampling.sample_pieces(odd, seed=1)) != first
    assert sampling.sample_pieces(empty).count() == 0


def test_long_text_without_spaces():
    pieces = sampling.load_pieces(sampling.default_file())
    text = "".join(chr(0x4E00 + i * 7919 % 5000) + "ab"[i % 2] for i in range(10_000))
    ids, _ = sampling.sample([text, "a"], np.arange(2), pieces)
    assert sampling.decode(ids[:-len(sampling.sample(["a"], np.array([1]), pieces)[0])].tolist(), pieces) == text


def test_runs_of_spaces_can_be_one_piece():
    pieces = sampling.load_pieces(sampling.default_file())
    text = "if x:\n" + " " * 16 + "\n" + " " * 5 + "y  "
    ids, at = sampling.sample([text] * 200, np.arange(200), pieces)
    drawn = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    assert all(sampling.decode(d, pieces) == text for d in drawn)
    assert {len(pieces.text[i]) for d in drawn for i in d if not pieces.text[i].strip(b" ")} >= {2, 4, 16}


def test_samples_follow_the_weights():
    pieces = sampling.load_pieces(sampling.default_file())
    ids, at = sampling.sample(["hello"] * 20_000, np.arange(20_000), pieces)
    seen: dict[tuple, int] = {}
    for a, b in zip(at[:-1], at[1:]):
        seen[tuple(ids[a:b].tolist())] = seen.get(tuple(ids[a:b].tolist()), 0) + 1
    weight = dict(zip(pieces.ids.tolist(), pieces.log_weight.tolist()))
    (one, n), (two, m) = sorted(seen.items(), key=lambda x: -x[1])[:2]
    ratio = np.exp(sum(weight[i] for i in one) - sum(weight[i] for i in two))
    assert n / m == pytest.approx(ratio, rel=0.3)


def labelled(spark, n=600):
    """Made-up texts; an insult marks the toxic ones, symbols the poor ones."""
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        toxic, poor = i % 4 == 0, i % 5 == 0
        words = [rnd.choice("green blue house tree walk read some other quiet river".split()) for _ in range(30)]
        words[rnd.randrange(30)] = "blockhead" if toxic else "neighbour"
        rows.append((i, " ".join(w + ("%%%" if poor else "") for w in words), int(toxic), 0 if poor else 1))
    return spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, toxic int, quality int")


def test_samples_of_any_share(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert ids.where(drawn("x", 10, 10)).count() == 20_000
    assert 4_700 < ids.where(drawn("x", 1, 4)).count() < 5_300
    many = 10 ** 11  # as if there were so many labels
    assert ids.where(drawn("x", 20_000_000, many)).count() < 20 and ids.where(drawn("x", 10 ** 8, many)).count() > 5


def test_toxicity_on_held_out_rows(spark, empty):
    rows = labelled(spark)
    docs, labels = rows.select("doc_id", "text", F.lit(1).alias("features")), rows.select("doc_id", "toxic")
    got = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in got]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(empty, labels.limit(0)).count() == 0


def test_grades_on_unseen_rows(spark, empty):
    rows = labelled(spark)
    ratings = rows.where("doc_id < 400").select("doc_id", (F.col("quality") * 2).alias("grade"))
    got = quality.grade_documents(rows, ratings, 3).join(rows, "doc_id").where("doc_id >= 400").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in got]) > 0.95
    assert quality.grade_documents(empty, ratings.limit(0), 3).count() == 0
