"""Operations on whole texts, against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import bpe, jobs, language, line_quality, near_duplicates, passages, pseudonyms, toxicity

PASSAGE = " ".join(f"shared{i}" for i in range(25))
LINE = "All of this line stands twice in the text."

#: Made up for the tests: nulls, empty and odd texts, copies, a long text, repeated rows.
TEXTS = [
    (1, f"The first text. {PASSAGE} and its end"),
    (2, f"Another start, {PASSAGE} other end"),
    (3, f"Another start, {PASSAGE} other end"),
    (3, f"Another start, {PASSAGE} other end"),
    (4, None),
    (5, ""),
    (6, " \t\n\x0b\x0c\r "),
    (7, f"{LINE}\n{LINE}\nÉté 漢字 😀 isn't split here  \n\nI'll say 'so' | # $5"),
    (8, "a b c d e f " * 2000),
    (9, "x" * 20000),
    (None, f"no id {PASSAGE}"),
    (10, f"{PASSAGE} {PASSAGE}"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names clash with those the operations make."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.withColumns({c: F.lit("own") for c in ("bucket", "score", "n_words", "fingerprint", "starts", "lettered")})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_against_all_windows(docs, nothing):
    size, first, gone = 20, {}, {}
    for doc, text in TEXTS:
        words = split(text)
        for i in range(len(words) - size + 1):
            place = (-1 if doc is None else doc, i)
            first[key] = min(first.get(key := tuple(words[i : i + size]), place), place)
    expected = []
    for doc, text in TEXTS:
        words, gone = split(text), set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < (-1 if doc is None else doc, i):
                gone |= set(range(i, i + size))
        expected.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = passages.remove_repeated_passages(docs, size)
    rows = [(r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found.collect()]
    assert Counter(rows) == Counter(expected)
    assert all(sum(x["to"] - x["from"] for x in r["removed"]) == r["n_removed"] for r in found.collect())
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_spans_merge_windows_that_touch():
    assert passages.spans(np.array([0, 1, 5, 20]), 5) == [(0, 10), (20, 25)]
    assert passages.spans(np.array([], int), 5) == []
    numbers = np.array([0, 1, 255, 256, 70000, 2**32 - 1])
    assert passages.unpack(passages.pack(numbers)).tolist() == numbers.tolist()


def plain_fingerprint(text):
    words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs, nothing):
    prints = [plain_fingerprint(t) for _, t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((d for (d, _), h in zip(TEXTS, group, strict=True) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, p - (1 << 64) if p >> 63 else p, least[g]) for (d, _), p, g in zip(TEXTS, prints, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_links_find_every_close_pair(spark, monkeypatch):
    """Random fingerprints around a few centres, in blocks small enough to be split."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(5)
    prints = set()
    for centre in rng.integers(0, 2**63, 4):
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            prints.add(int(centre) ^ sum(1 << int(b) for b in flips))
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = dict(map(tuple, near_duplicates.components(near_duplicates.links(rows, 4)).collect()))
    label = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if label[b] < label[a] and ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    label[a], changed = label[b], True
    assert {p: roots.get(p, p) for p in signed} == label


def test_masks_leave_out_any_four_bits():
    masks = near_duplicates.covering_masks(4)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        bits = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not m & bits for m in masks)


def test_tokens_match_the_reference_encoder(docs, nothing):
    path = jobs.tokenizer_path()
    ranks = bpe.read_ranks(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["bytes"])) for r in found) == Counter(
        (d, tuple(other.encode_ordinary(t or "")), (t or "").encode()) for d, t in TEXTS
    )
    assert bpe.decode(bpe.encode(nothing, ranks), ranks).count() == 0

    rng, encoder = np.random.default_rng(2), bpe.Encoder(ranks)
    signs = ["'", "s", "re", "ll", "t", " ", "  ", "\n", "\t", "a", "É", "1", "²", "!", "漢", "😀", "́", "\xa0", "\x00", "\x1c"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 25))) for _ in range(3000)]
    ids, bounds = encoder.encode(texts)
    for i, t in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == other.encode_ordinary(t), repr(t)


def test_offsets_lead_from_tokens_to_the_text(docs, nothing):
    ranks = bpe.read_ranks(jobs.tokenizer_path())
    tokens = {r: t for t, r in ranks.items()}
    found = bpe.encode(docs, ranks, offsets=True)
    texts = Counter()
    for r in found.collect():
        assert r["offsets"] == [0, *accumulate(len(tokens[i]) for i in r["ids"])][: len(r["ids"])]
        texts[b"".join(tokens[i] for i in r["ids"])] += 1
    for start, length in ((0, 3), (2, 9), (7, 1), (30, 500)):
        cut = Counter(bytes(r["bytes"]) for r in bpe.excerpt(found, ranks, start, length).collect())
        expected = Counter()
        for t, n in texts.items():
            expected[t[start : start + length]] += n
        assert cut == expected
    assert bpe.excerpt(bpe.encode(nothing, ranks, offsets=True), ranks, 0, 5).count() == 0


def test_merging_together_equals_merging_alone():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS), "rb"))}
    pieces = [hashlib.sha256(bytes([i])).hexdigest()[: i % 40 + 1].encode() for i in range(200)]
    assert bpe.Encoder(ranks).merge_together(pieces) == [np.array(bpe.merge(p, ranks), np.int32).tobytes() for p in pieces]


def test_quality_measures(docs, nothing):
    known = line_quality.crf.fit([])
    rows = {r["doc_id"]: r for r in line_quality.judge(docs, known).collect()}
    for doc, text in TEXTS:
        words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
        r = rows[doc]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or "")) and r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] == (not r["base_failed"])
    assert line_quality.judge(nothing, known).count() == 0


def test_crf_learns_from_neighbours():
    """Label 1 comes in runs; the second feature is a weak hint."""
    rng = np.random.default_rng(3)
    sequences = []
    for _ in range(200):
        y = np.repeat(rng.integers(0, 2, 5), 6)
        hint = np.where(rng.random(30) < 0.75, y, 1 - y)
        sequences.append((np.column_stack([1 - hint, hint]).astype(float), y))
    model = line_quality.crf.fit(sequences[:150])
    # The values that made the sequences: odds of 3 to 1 for the hint, 11 to 1 for staying.
    hint, stay = np.log(3) / 2, np.log(11) / 2
    ideal = line_quality.crf.Crf(np.array([[hint, -hint], [-hint, hint]]), np.zeros(2), np.array([[stay, -stay], [-stay, stay]]))
    right = lambda m: np.mean([np.mean(np.array(m.decode(x)) == y) for x, y in sequences[150:]])
    assert right(model) > right(ideal) - 0.02
    assert np.abs(model.weight - ideal.weight).max() < 0.1
    x = sequences[0][0][:8]
    def score(labels):
        emit = x @ model.weight + model.bias
        return sum(emit[i, a] for i, a in enumerate(labels)) + sum(model.step[a, b] for a, b in zip(labels, labels[1:], strict=False))
    every = [[n >> i & 1 for i in range(8)] for n in range(256)]
    assert score(model.decode(x)) == pytest.approx(max(map(score, every)))


def test_language_of_held_out_texts(docs, nothing, spark, medium_dir):
    rows = jobs.languages(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id")
    right = rows.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.train(spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(found[d]["lang_pred"] == "und" and found[d]["score"] == 0 for d in (4, 5, 6))
    assert found[7]["lang_pred"] in ("de", "en") and 0 < found[7]["score"] <= 1
    assert language.identify(nothing, model).count() == 0
    assert {r["lang_pred"] for r in language.identify(docs, language.train(docs.withColumn("lang", F.lit(None)))).collect()} == {"und"}


def test_toxic_texts_that_training_has_not_seen(docs, nothing, spark):
    """Made-up texts: toxic ones hold one of two invented insults in every ten words."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = rng.choice([f"w{j}" for j in range(60)], 50)
        if i % 4 == 0:
            words[::10] = rng.choice(["blorgh", "Znarf!"], 5)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table, model).where("doc_id >= 300").collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found)
    assert toxicity.keep_ordinary(table, model).columns == table.columns
    assert toxicity.keep_ordinary(table, model).count() == 300
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(nothing, model).count() == 0
    blank = toxicity.train(nothing, table.select("doc_id", "toxic"))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, blank).collect()} == {0}


def test_rare_insults_count_by_their_evidence(spark):
    """Made-up texts: ten invented insults, each after four different words only."""
    rng, rows = np.random.default_rng(6), []
    for i in range(800):
        words = [f"w{j}" for j in rng.integers(0, 60, 29)] + [f"own{i}"]
        if i % 8 == 0:
            for at in (5, 15):
                words[at : at + 2] = f"w{(i // 80 + at // 10) % 4}", f"insult{i // 8 % 10}"
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 640").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table, model).where("doc_id >= 640").collect()
    assert all(r["predicted"] for r in found if r["doc_id"] % 8 == 0)
    assert sum(r["predicted"] for r in found if r["doc_id"] % 8) < 0.03 * len(found)
    assert model.ratio(b"w50 own8 " + b"w1 " * 28) < model.ratio(b"w50 insult3 " + b"w1 " * 28) / 5


def test_terms_too_many_to_send_are_joined(docs, spark, monkeypatch):
    """Made-up texts with an invented insult; the scores are the same either way."""
    rows = [(i, f"{'blorgh' if i % 4 == 0 else 'hello'} w{i % 7} {'blorgh' if i % 4 == 0 else 'w'} w{i % 5}", int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    every = table.select("doc_id", "text").unionByName(docs.select("doc_id", "text")).unionByName(table.limit(9).select("doc_id", "text"))
    found = []
    for held in (1 << 22, 0):
        monkeypatch.setattr(toxicity, "HELD", held)
        model = toxicity.train(table, table.select("doc_id", "toxic"))
        scores = sorted((r["doc_id"] or -1, r["score"]) for r in toxicity.score_toxicity(every, model).collect())
        found.append((scores, toxicity.keep_ordinary(every, model).count()))
    assert [d for d, _ in found[0][0]] == [d for d, _ in found[1][0]]
    assert [x for _, x in found[0][0]] == pytest.approx([x for _, x in found[1][0]])
    assert found[0][1] == found[1][1] < every.count()


def test_only_words_with_rare_terms_leave_their_texts(spark, monkeypatch):
    """Made-up texts, one in four with an invented insult; most words have no term."""
    rows = [(i, " ".join(f"{'hello' if i % 4 else 'blorgh'} " * (j % 20 == 0) + f"w{(i + j) % 40}" for j in range(40)), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole = toxicity.train(table, table.select("doc_id", "toxic"))
    monkeypatch.setattr(toxicity, "HELD", 1)
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    assert len(model.terms.keys) == 1 and 1 + model.rare.count() == len(whole.terms.keys)
    stored, keep = [], toxicity.session.materialize
    monkeypatch.setattr(toxicity.session, "materialize", lambda df, *a, **k: stored.append(keep(df, *a, **k)) or stored[-1])
    scores = [dict(toxicity.score_toxicity(table, m).select("doc_id", "score").collect()) for m in (whole, model)]
    assert scores[0] == pytest.approx(scores[1])
    assert stored[0].agg(F.sum(F.size("_word"))).first()[0] < 0.1 * 2 * 42 * len(rows)


def test_few_toxic_labels_are_enough(spark):
    """Made-up texts, one in fifty with an invented insult; the curve sees four texts."""
    rng, rows = np.random.default_rng(7), []
    for i in range(1000):
        words = [f"w{j}" for j in rng.integers(0, 500, 30)]
        if i % 50 == 0:
            words[::5] = ["blorgh"] * 6
        rows.append((i, " ".join(words), int(i % 50 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 800").select("doc_id", "toxic"), max_curve=4)
    found = toxicity.score_toxicity(table, model).where("doc_id >= 800").collect()
    assert {r["doc_id"] for r in found if r["predicted"]} == {800, 850, 900, 950}


#: Made-up personal data; the card numbers pass the check digit unless said otherwise.
PERSONAL = [
    (1, "Mail ann.7@mail.example.com, card 4111111111111111, born 1990-02-28."),
    (2, "card 4111111111111111 again; 4111 1111 1111 1111; not a card: 4111111111111112"),
    (3, "+1 (017) 555-7713 or 10.0.0.1 or 999.1.1.1 on 31.12.1999 and 2021-02-30, 12/25/2020"),
    (4, None),
    (5, ""),
    (6, "nothing personal in 12 words or 3.14"),
    (6, "nothing personal in 12 words or 3.14"),
]


def test_pseudonyms_keep_format_and_links(spark):
    rows = spark.createDataFrame(PERSONAL, "doc_id long, text string").withColumn("new", F.lit(7))
    changed = pseudonyms.pseudonymize(rows, "a key for this test")
    assert changed.columns == ["doc_id", "text", "new", "n_replaced"]
    found = {r["doc_id"]: r for r in changed.collect()}
    one, two, three = (found[i]["text"] for i in (1, 2, 3))
    mail, card, day = re.fullmatch(r"Mail (\w{3}\.\d@mail\.example\.com), card (\d{16}), born (\d{4}-\d\d-\d\d)\.", one).groups()
    assert mail != "ann.7@mail.example.com" and day != "1990-02-28" and card != "4111111111111111"
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert two.startswith(f"card {card} again; ") and two.endswith("not a card: 4111111111111112")
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} or \d+\.\d+\.\d+\.\d+ or 999\.1\.1\.1 on \d\d\.\d\d\.\d{4} and 2021-02-30, \d\d/\d\d/\d{4}", three)
    assert [found[i]["n_replaced"] for i in (1, 2, 3, 4, 5, 6)] == [3, 2, 4, 0, 0, 0]
    assert (found[4]["text"], found[5]["text"], found[6]["text"]) == (None, "", PERSONAL[5][1])
    assert pseudonyms.pseudonymize(rows.where("false"), "k").count() == 0


def test_pseudonyms_of_different_values_differ(spark):
    """Every day of eight years in a slashed layout, and all texts of four digits."""
    days = spark.sql("SELECT date_add(DATE'1990-01-01', cast(id AS int)) AS d FROM range(3000)")
    for layout in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "d.M.yyyy"):
        texts = days.select(F.date_format("d", layout).alias("v")).distinct()
        assert texts.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).where("p IS NOT NULL").distinct().count() == texts.count()
    texts = spark.sql("SELECT lpad(cast(id AS string), 4, '0') AS v FROM range(10000)")
    assert texts.select(pseudonyms.permute_text(F.col("v"), "k").alias("p")).distinct().count() == 10000


#: Made-up values, each in several layouts.
LAYOUTS = [
    ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    ["+1 (202) 555-0143", "202-555-0143", "1-202-555-0143", "(202) 555-0143", "+12025550143"],
    ["+49 30 12345678", "+49 (30) 1234-5678", "+493012345678"],
    ["+33 6 12 34 56 78", "+33612345678"],
]


def test_values_are_linked_across_layouts(spark):
    for layouts in LAYOUTS:
        texts = spark.createDataFrame([(i, f"Call {v}.") for i, v in enumerate(layouts)], "doc_id int, text string")
        found = [r["text"] for r in pseudonyms.pseudonymize(texts, "k").orderBy("doc_id").collect()]
        assert [re.sub(r"\d", "0", t) for t in found] == [re.sub(r"\d", "0", f"Call {v}.") for v in layouts]
        own = {re.sub(r"\D", "", t)[-8:] for t in found}
        assert len(own) == 1 and own != {re.sub(r"\D", "", layouts[0])[-8:]}


def test_one_day_in_many_layouts(spark):
    """All are the 25th of December 2020; the pseudonyms are one other day."""
    days = ["2020-12-25", "2020/12/25", "25.12.2020", "25/12/2020", "12/25/2020"]
    texts = spark.createDataFrame([(i, v) for i, v in enumerate(days)], "doc_id int, text string")
    iso, slashed, dotted, day_first, month_first = [r["text"] for r in pseudonyms.pseudonymize(texts, "k").orderBy("doc_id").collect()]
    year, month, day = iso.split("-")
    assert (slashed, dotted, day_first, month_first) == (f"{year}/{month}/{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}")
    assert iso != days[0] and int(day) > 12


def test_replaced_numbers_are_valid(spark):
    """Social security numbers, made up, stay such as are issued."""
    numbers = spark.sql("SELECT format_string('%03d-%02d-%04d', 1 + id % 600, 1 + id % 99, 1 + id) AS v FROM range(5000)")
    found = [r["p"] for r in numbers.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).collect()]
    assert len(set(found)) == 5000
    assert not [p for p in found if re.match("000|666|9", p) or p[4:6] == "00" or p.endswith("0000")]


def test_key_stays_secret(spark, docs):
    """An empty key is refused, and no plan shows the key or what is made of it."""
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(docs, "")
    changed = pseudonyms.pseudonymize(docs, "hunter2")
    plan = changed._jdf.queryExecution().toString()
    assert "hunter2" not in plan and hashlib.sha256(b"hunter2").hexdigest() not in plan
    with pytest.raises(ValueError, match="already"):
        pseudonyms.pseudonymize(docs, "k", counted="n_words")
