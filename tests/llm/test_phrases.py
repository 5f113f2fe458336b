"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import pytest

from marketlake.llm import phrases, text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "lang string, text string, id long, slice string"


def counted(rows, least: int, best: int) -> list[tuple]:
    """What `phrases.phrases` should return, by dictionaries."""
    found, total = defaultdict(Counter), Counter()
    for lang, text_, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text_ or "").translate(LOWER)):
            parts = re.findall("[^ \t]+", piece)
            total[lang] += len(parts)
            found[lang].update(tuple(parts[i:j]) for i in range(len(parts)) for j in range(i + 1, min(i + 5, len(parts)) + 1))
    out = []
    for lang, count in found.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            q[i:j] for q, b in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
            if j - i < len(q) and b >= candidates[q[i:j]]
        }
        scored = []
        for p in candidates.keys() - inside:
            a, n = count[p], total[lang]
            score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]], n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


ROWS = [
    ("en", "New York is big. New York, new york!", 1, "a"),
    ("en", "New York is big. New York, new york!", 1, "a"),
    ("en", "new\tyork  is\x0bbig: is big", 2, None),
    ("en", None, 3, "b"),
    ("en", "", 4, "b"),
    ("en", " .,;:!?\n", 4, "b"),
    (None, "Ärger Ärger Ärger ärger ärger", None, "c"),
    ("fr", "a a a a a a a a", 6, "d"),
    ("fr", "b c. " * 5000, 7, "e"),
    ("fr", "c b c b", 8, "f"),
]


@pytest.mark.parametrize(("least", "best"), [(2, 2000), (1, 3), (100, 2000)])
def test_equals_a_plain_count(spark, least, best):
    text.prepare(spark)
    found = phrases.phrases(spark.createDataFrame(ROWS, SCHEMA).repartition(3), least=least, best=best)
    assert sorted(tuple(r) for r in found.collect()) == counted(ROWS, least, best)


def test_no_rows(spark):
    assert phrases.phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    """One word pair among many other words: 1000 * a * n passes 2**63 only on
    far larger tables, so the arithmetic is tried on its own."""
    a, n, left, right = 10**12 + 7, 10**15 + 11, 10**13 + 3, 10**12 + 9
    one = spark.createDataFrame([(a, n, [left], [right])], "a long, n long, heads array<long>, tails array<long>")
    cut = one.select(phrases.weakest_cut(2).alias("cut")).first()["cut"]
    assert cut["score"] == 1000 * a * n // (left * right)


def test_job_over_all_documents(spark, medium_dir):
    from marketlake.llm import jobs

    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("lang", "text").collect()]
    found = jobs.frequent_phrases(spark, medium_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == counted(rows, 100, 2000)


def test_groups_are_counted_in_shares(spark, monkeypatch):
    """Many slices and shares: a phrase's occurrences meet in one share, and
    what is stored of a slice's groups is a block for each share, not a row for each."""
    text.prepare(spark)
    monkeypatch.setattr(phrases, "SHARE", 2000)
    words = [f"w{i * i % 97}" for i in range(3000)]
    rows = [("en" if i % 3 else "fr", " ".join(words[i : i + 40]), i, "a") for i in range(0, 2900, 9)]
    stored = []
    materialize = phrases.session.materialize

    def noted(df, *args, **options):
        out = materialize(df, *args, **options)
        stored.append(out)
        return out

    monkeypatch.setattr(phrases.session, "materialize", noted)
    found = phrases.phrases(spark.createDataFrame(rows, SCHEMA).repartition(7), least=5)
    assert sorted(tuple(r) for r in found.collect()) == counted(rows, 5, 2000)
    words, pairs = (next(df for df in stored if name in df.columns and "share" in df.columns) for name in ("words", "head"))
    for groups in (words, pairs):
        shares = groups.select("share").distinct().count() - 1
        assert shares > 3
        assert groups.where("share IS NOT NULL").count() <= 7 * shares
