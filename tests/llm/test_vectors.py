"""Vector compression against the same rounds with all distances in Python's own integers or plain arrays."""

import hashlib
import math

import numpy as np
import pytest

from creditlake.llm.queries import compressed_vectors
from creditlake.llm.vectors import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by vec_id, and the codebooks' digest, with every distance measured."""
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    good.sort(key=lambda r: (r[0], r[1]))
    numbers = np.floor(np.array([r[1] for r in good], dtype=np.float64) * 1024).clip(-(1 << 24), 1 << 24).astype(np.int64)
    codes, errors, books = [], 0, []
    for points in np.split(numbers, parts, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            squared = np.stack([((points - entry) ** 2).sum(1) for entry in book], axis=1)
            code = squared.argmin(1)
            if step < rounds:
                for k in set(code.tolist()):
                    book[k] = points[code == k].sum(0) // (code == k).sum()
        codes.append(code)
        errors = errors + squared.min(1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    found = [(r[0], "".join(f"{code[i]:02x}" for code in codes), int(errors[i])) for i, r in enumerate(good)]
    return sorted(found), digest


def found_codes(df):
    found, books = compress_vectors(df)
    return sorted((r["row"]["vec_id"], r["code"].hex(), r["error"]) for r in found.collect()), books.sha256()


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_query_equals_plain_rounds(spark, tables, size):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{tables[size]}/embeddings.parquet").collect()]
    codes, digest = plain_codes(rows)
    result = compressed_vectors(spark, tables[size]).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in result) == codes
    assert {r["codebooks_sha256"] for r in result} == {digest}
    labels, errors = {}, {}
    for vec_id, _, label in rows:
        labels.setdefault(vec_id, set()).add(label)
    if all(len(of) == 1 for of in labels.values()):
        for r in result:
            (label,) = labels[r["vec_id"]]
            errors[label] = errors.get(label, 0) + r["error"]
        assert all(r["label_error"] == errors[min(labels[r["vec_id"]], key=str)] for r in result)


def test_copies_and_large_numbers(spark):
    """Most rows are copies, ties are frequent, and some components are too large for exact floating point."""
    rng = np.random.default_rng(5)
    rows = [(n, [0.25] * 8 if n % 3 else [float(x) for x in rng.integers(-3, 4, 8) / 4], n % 2) for n in range(900)]
    rows += [(1000 + n, [float(x) for x in (rng.random(8) * 40_000).astype(np.float32)], None) for n in range(200)]
    assert found_codes(spark.createDataFrame(rows, SCHEMA)) == plain_codes(rows)


def test_few_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(3, [0.5, 0.5, 0.5, 0.5], 1), (1, [0.1, 0.2, 0.3, -0.4], None), (1, [0.1, 0.2, 0.3, -0.4], 2)]
    bad = [(0, None, 1), (2, [nan, 0.0, 0.0, 0.0], 1), (4, [inf, 0.0, 0.0, 0.0], 1), (5, [None, 0.0, 0.0, 0.0], 1), (6, [], 1), (7, [1.0], 1)]
    assert found_codes(spark.createDataFrame(good + bad, SCHEMA)) == plain_codes(good)


def test_clashing_columns_and_empty_table(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0, 2.0, 3.0], "a", 7)], "vec_id long, embedding array<float>, codes string, error long")
    (row,) = compress_vectors(df)[0].collect()
    assert (row["row"]["codes"], row["row"]["error"], row["error"]) == ("a", 7, 0)
    empty, books = compress_vectors(df.where("vec_id < 0"))
    assert empty.count() == 0 and all(len(part) == 0 for part in books.parts)
