"""Each operator against a plain implementation on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickstar.llm import decontamination, exact_duplicates, language_id, near_duplicates, packed_ids
from clickstar.llm import repeated_lines, sentencepiece_codec, token_counts, toxicity
from clickstar.llm.components import connected_components
from clickstar.llm.perfect_hash import PerfectHash
from tests.llm.documents import odd_texts, sentence, table, texts_by_id, tokenizer

SPACES = re.compile("[\x20\x09-\x0d]+")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts()).cache()


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


# near duplicates


def plain_simhash(text: str) -> int:
    words = [w for w in SPACES.split(lowered(text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks: dict[int, int]) -> dict[int, int]:
    group = {d: d for d in marks}
    while True:
        new = {d: min(group[e] for e in marks if (marks[d] ^ marks[e]).bit_count() <= 4) for d in marks}
        if new == group:
            return group
        group = new


def test_near_duplicates_match_all_pairs(docs):
    want = {d: plain_simhash(t) for d, t in texts_by_id(docs).items()}
    got = by_id(near_duplicates.near_duplicates(docs))
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == want
    assert {d: r.component_id for d, r in got.items()} == plain_groups(want)


def test_search_keys_meet_for_every_difference_of_four_bits():
    pick = np.random.default_rng(3)
    marks = pick.integers(0, 2**64, 20_000, dtype=np.uint64)
    near = marks.copy()
    for k in range(len(near)):
        for bit in pick.choice(64, k % 5, replace=False):
            near[k] ^= np.uint64(1 << int(bit))
    rows, keys = near_duplicates.search_keys(marks)
    other_rows, other_keys = near_duplicates.search_keys(near)
    assert set(range(len(marks))) == {r for r, _ in set(zip(rows.tolist(), keys.tolist())) & set(zip(other_rows.tolist(), other_keys.tolist()))}


def test_codewords_are_within_three_bits():
    words = np.random.default_rng(4).integers(0, 1 << 23, 5000)
    codes = {}
    for number in range(4096):
        shifted = np.array([number << 11])
        codes[number] = int((shifted ^ near_duplicates._remainder(shifted))[0])
    assert all((int(w) ^ codes[int(n)]).bit_count() <= 3 for w, n in zip(words, near_duplicates.nearest_codeword(words)))
    rows, _ = near_duplicates.nearby_codewords(words)
    assert set(np.bincount(rows)) <= {1, 6}


def test_long_runs_of_equal_keys_link_without_all_pairs():
    pick = random.Random(5)
    marks = [0]
    for _ in range(400):
        marks.append(pick.choice(marks) ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64))
    marks += [pick.getrandbits(64) for _ in range(200)]
    nodes = np.arange(len(marks))
    a, b = near_duplicates._links(np.zeros(len(marks), np.int64), np.array(marks, np.uint64), nodes, 4)
    group = {int(n): int(n) for n in nodes}
    for _ in range(len(marks)):
        for x, y in zip(a.tolist(), b.tolist()):
            group[x] = group[y] = min(group[x], group[y])
    assert group == plain_groups(dict(enumerate(marks)))
    assert len(a) < len(marks)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(1000, k) for k in range(900, 999)] + [(7, 7), (3, 4), (None, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 900 for k in [*range(900, 999), 1000]}


# exact duplicates


def test_exact_duplicates(docs):
    texts = texts_by_id(docs)
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[SPACES.sub("", t)].append(d)
    want = {}
    for content, members in groups.items():
        keep = min(members, key=lambda d: (-len(texts[d]), d))
        want |= {d: (keep, len(members), d == keep, sha(content)) for d in members}
    assert {d: tuple(r)[1:] for d, r in by_id(exact_duplicates.exact_duplicates(docs)).items()} == want
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d, w in want.items() if w[2]}


# benchmark contamination


def plain_contamination(text: str, items: list[tuple]) -> tuple:
    cut = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    words = cut.findall(lowered(text))
    hit, found = set(), set()
    for item, content in items:
        own = cut.findall(lowered(content or ""))
        for k in range(max(len(own) - 10, 0) + 1 if own else 0):
            run = own[k : k + 10]
            for at in range(len(words) - len(run) + 1):
                if words[at : at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found |= {item} - {None}
    return len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)


def test_contamination(spark, docs):
    # Invented benchmark items: passages of the invented texts, a short one, a null, repeated ids.
    passage = " ".join(sentence(1, 160).split()[20:45])
    items = [(10, passage), (9, passage.upper() + "!"), (9, "word"), (3, None), (4, "..."), (None, "corn wheel"), (5, "42 tree's moon")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.contamination(docs, bench))
    assert {d: tuple(r)[1:] for d, r in got.items()} == {d: plain_contamination(t, items) for d, t in texts_by_id(docs).items()}
    clean = {d for d, r in got.items() if not r.contaminated}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == clean and clean


def test_hits_point_into_the_original_text():
    text = "Æon --  Corn\tWHEEL, corn".encode()
    (hit,) = decontamination.Matcher(["corn wheel"]).scan(text).hits
    assert text[hit["start"] : hit["end"]] == b"Corn\tWHEEL"


def test_benchmark_in_several_blocks(spark, docs, monkeypatch):
    items = [(k, " ".join(sentence(1, 160).split()[k : k + 12])) for k in range(0, 100, 5)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = by_id(decontamination.contamination(docs, bench))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    assert by_id(decontamination.contamination(docs, bench)) == want


# tokens


def test_token_counts(docs):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {}
    for d, t in texts_by_id(docs).items():
        n = len(library.encode(t, add_special_tokens=False).ids)
        want[d] = (len(t.encode()), n, n > 2048)
    assert {d: tuple(r)[1:] for d, r in by_id(token_counts.token_counts(docs, path)).items()} == want


@pytest.mark.parametrize("chunk", [1, 2, 7, 64])
def test_chunks_compose_to_the_whole_count(chunk):
    transducer = token_counts.CountingTransducer(tokenizer("word_bpe_49k.json"))
    for text in odd_texts():
        data = (text or "")[:3000].encode()
        assert transducer.count(data, chunk) == transducer.count(data)


def test_stored_token_ids(spark, docs, scratch_dir):
    path = tokenizer("byte_bpe_50k.json")
    library, start, want = Tokenizer.from_file(path), 0, {}
    for d, t in sorted(texts_by_id(docs).items()):
        ids = [*library.encode(t, add_special_tokens=False).ids, 2]
        want[d] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    packed_ids.write_ids(docs, f"{scratch_dir}/ids", path, end_id=2)
    assert {d: tuple(r)[1:] for d, r in by_id(packed_ids.stored_digests(spark, f"{scratch_dir}/ids")).items()} == want
    one = max(want)
    (ids,) = packed_ids.read_ids(spark, f"{scratch_dir}/ids", one)
    assert (len(ids), zlib.crc32(ids)) == want[one][1:]


@pytest.mark.parametrize("width", [1, 5, 8, 13, 16, 17, 31, 32])
def test_packed_bits(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003).astype(np.uint32)
    bits = packed_ids.pack(ids, width)
    assert len(bits) == -(-len(ids) // 8) * width
    for a, b in ((0, 1003), (5, 6), (8, 16), (7, 801), (3, 3)):
        assert (packed_ids.unpack(bits, width, a, b) == ids[a:b]).all()


def test_sentencepiece(docs):
    path = tokenizer("piece_bpe_32k.model")
    texts, library = texts_by_id(docs), SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_codec.encode_documents(docs, path).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {d: library.encode(t) for d, t in texts.items()}
    decoded = sentencepiece_codec.decode_documents(encoded, path)
    assert {r.doc_id: r.text for r in decoded.collect()} == {d: library.decode(library.encode(t)) for d, t in texts.items()}
    checks = sentencepiece_codec.verified_encoding(docs, path).collect()
    assert all(r.parity for r in checks)
    assert {r.doc_id for r in checks if not r.round_trip} <= {d for d, t in texts.items() if "▁" in t}


# lines


def test_repeated_lines(spark, monkeypatch):
    shared = ["A line that many documents share", "another line of twenty", "é" * 20, "é" * 19, "short"]
    pick = random.Random(6)
    texts = ["\n".join(pick.choice([f"  {s.upper()}\t", s, f"own line number {pick.random()}"]) for s in pick.choices(shared, k=6)) for _ in range(60)]
    docs = table(spark, [*texts, *odd_texts(), shared[0]])
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for d, t in texts_by_id(docs).items():
        for line in t.split("\n"):
            holders[key(line)].add(d)
    want = {}
    for d, t in texts_by_id(docs).items():
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or d == max(holders[key(x)])]
        want[d] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert {d: tuple(r)[1:] for d, r in by_id(repeated_lines.drop_repeated_lines(docs)).items()} == want
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 2)
    monkeypatch.setattr(repeated_lines, "SHARDS_AT_ONCE", 1)
    assert {d: tuple(r)[1:] for d, r in by_id(repeated_lines.drop_repeated_lines(docs)).items()} == want


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(7).integers(0, 2**64, (2, 10_000), dtype=np.uint64)
    keys[0, :5000] = keys[0, 0]  # keys may share a half
    index = PerfectHash.build(*keys)
    assert sorted(index.numbers(*keys)) == list(range(10_000))
    assert len(index.words) * 64 < 5 * 10_000


# languages


def test_languages_need_no_declaration(spark):
    letters = {"en": "the of and with that house water", "fr": "les une dans où être maison était"}
    pick = random.Random(8)
    rows = []
    for k in range(300):
        lang = pick.choice(["en", "fr"])
        declared = None if k % 3 == 0 else lang if k % 10 else "xx"
        rows.append((k, " ".join(pick.choices(letters[lang].split(), k=30)), declared, f"https://{lang}{k % 4}.example.{lang}/p", lang))
    rows += [(1000, None, "en", "x", None), (1001, "", None, None, None), (1002, "12 34 !!", "fr", "http://fr1.example.fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, url string, host string")
    got = by_id(language_id.identify_languages(docs, F.col("declared"), F.col("url")))
    assert all(got[r[0]].language == r[4] and got[r[0]].accepted for r in rows if r[4])
    assert not any(got[k].accepted for k in (1000, 1001, 1002))
    kept = language_id.drop_unidentified(docs, F.col("declared"), F.col("url"))
    assert kept.count() == 300 and kept.columns == docs.columns


def test_rare_languages_are_known_and_strange_letters_refused(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGE_DOCS", 20)
    letters = {"en": "the of and with that house water", "fr": "les une dans où être maison était"}
    pick = random.Random(12)
    rows = [(k, " ".join(pick.choices(letters["fr" if k % 500 == 7 else "en"].split(), k=30)), "fr" if k % 500 == 7 else "en") for k in range(2000)]
    rows.append((5000, "zqxj vkzq jjxq wqzx " * 10, None))  # made up: letters of no language
    got = by_id(language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("lang"), F.lit(None).cast("string")))
    assert all(got[k].language == lang and got[k].accepted for k, _, lang in rows if lang)
    assert not got[5000].accepted


# all of them


def test_empty_tables(spark, empty, scratch_dir):
    bench = spark.createDataFrame([], "item_id long, text string")
    packed_ids.write_ids(empty, f"{scratch_dir}/ids", tokenizer("byte_bpe_50k.json"), end_id=2)
    for out in (
        near_duplicates.near_duplicates(empty), exact_duplicates.exact_duplicates(empty), decontamination.contamination(empty, bench),
        token_counts.token_counts(empty, tokenizer("word_bpe_49k.json")), packed_ids.stored_digests(spark, f"{scratch_dir}/ids"),
        sentencepiece_codec.verified_encoding(empty, tokenizer("piece_bpe_32k.model")), repeated_lines.drop_repeated_lines(empty),
        language_id.identify_languages(empty, F.col("lang"), F.col("source")),
    ):
        assert out.count() == 0


def test_repeated_rows_missing_ids_and_clashing_columns(spark, docs, scratch_dir):
    rows = docs.limit(12)
    odd = rows.unionByName(rows).unionByName(rows.withColumn("doc_id", F.lit(None).cast("long")))
    clashes = ["dropped_id", "kept", "fingerprint", "component_id", "n_words", "hits", "content_hash", "declared", "host", "ids", "high"]
    odd = odd.withColumns({c: F.lit("mine") for c in clashes}).cache()
    bench = spark.createDataFrame([(1, "word")], "item_id long, text string")
    packed_ids.write_ids(odd, f"{scratch_dir}/ids", tokenizer("byte_bpe_50k.json"), end_id=2)
    for out in (
        near_duplicates.near_duplicates(odd), exact_duplicates.exact_duplicates(odd), decontamination.contamination(odd, bench),
        token_counts.token_counts(odd, tokenizer("word_bpe_49k.json")), packed_ids.stored_digests(spark, f"{scratch_dir}/ids"),
        sentencepiece_codec.verified_encoding(odd, tokenizer("piece_bpe_32k.model")), repeated_lines.drop_repeated_lines(odd),
        language_id.identify_languages(odd, F.col("lang"), F.col("source")),
    ):
        assert out.count() == 36
    for left in (
        near_duplicates.drop_near_duplicates(odd), exact_duplicates.drop_exact_duplicates(odd),
        decontamination.drop_contaminated(odd, bench), language_id.drop_unidentified(odd, F.col("lang"), F.col("source")),
    ):
        assert left.columns == odd.columns
        assert left.filter("doc_id IS NULL").count() == 12


# toxicity


def test_toxicity_on_held_out_labels(spark):
    # Invented texts: toxic ones hold one or two invented insults among ordinary words.
    pick = random.Random(9)
    ordinary = [a + b for a in ("lan", "mor", "tis", "ved", "kul") for b in ("a", "eto", "ism", "ora", "und", "ix")]
    insults = [f"grumpf{end}" for end in ("", "el", "on", "ish")] + ["Blorg!"]
    rows = []
    for k in range(1500):
        words = pick.choices(ordinary, k=pick.randrange(5, 200))
        if k % 5 == 0:
            words += pick.sample(insults, pick.randrange(1, 3))
        pick.shuffle(words)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    rows += [(2000, None, None), (2001, "", 5), (None, "lana", 0)]
    people = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = people.filter("doc_id % 7 < 4 OR doc_id >= 2000").select("doc_id", "toxic")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(people, labels.unionByName(labels)).collect()}
    held_out = [(got[k] >= 0.5) == bool(label) for k, _, label in rows[:1500] if k % 7 >= 4]
    assert np.mean(held_out) > 0.98
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values()) and got[2000] == got[2001] < 0.5
    for few in (labels.limit(0), labels.filter("toxic = 1")):
        assert {r.score for r in toxicity.toxicity_scores(people, few).collect()} == {float(few.count() > 0)}
    assert toxicity.toxicity_scores(people.limit(0), labels).count() == 0


def insulted(spark, toxic_part, ordinary_part, n=600):
    """Scores of invented texts of both kinds, half of them without a label, and the labels."""
    pick = random.Random(10)
    ordinary = [a + b for a in ("lan", "mor", "tis", "ved", "kul") for b in ("a", "eto", "ism", "ora", "und", "ix")]
    rows = []
    for k in range(n):
        words = pick.choices(ordinary, k=20)
        words.insert(pick.randrange(20), toxic_part if k % 4 == 0 else ordinary_part)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    people = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(people, people.filter("doc_id % 8 < 5").select("doc_id", "toxic")).collect()}
    return [(got[k], label) for k, _, label in rows if k % 8 >= 5 or k % 8 == 4]


def test_toxicity_of_a_pair_of_harmless_words(spark):
    # Both words are as frequent in either kind; only their order tells, in too few texts for a table of frequent pairs.
    scores = insulted(spark, "grumpf blorg", "blorg grumpf", 240)
    assert min(s for s, label in scores if label) > max(s for s, label in scores if not label)


def test_toxicity_tells_words_with_equal_beginnings_apart(spark):
    scores = insulted(spark, "worthless", "worthy")
    assert min(s for s, label in scores if label) > max(s for s, label in scores if not label)


def test_toxicity_of_many_milder_cues(spark):
    # Invented texts of the same words; toxic ones use half of them three times as often.
    pick = random.Random(13)
    words = [a + b for a in ("lan", "mor", "tis", "ved", "kul") for b in ("a", "eto", "ism", "ora")]
    rows = [(k, " ".join(pick.choices(words, [3 if k % 2 else 1] * 10 + [1 if k % 2 else 3] * 10, k=40)), k % 2) for k in range(1600)]
    people = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(people, people.filter("doc_id < 1200").select("doc_id", "toxic")).collect()}
    assert np.mean([(got[k] >= 0.5) == bool(label) for k, _, label in rows[1200:]]) > 0.95
