import numpy as np
import pytest

from ledgerlens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, merged, priced, source_divergence
from ledgerlens.llm.tables import read_table
from tests.sqlcheck import check, diff, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    check(source_divergence(read_table(spark, base, "documents")), SOURCE_DIVERGENCE_SQL, base)


def test_many_slices_and_blocks_give_the_same(spark, tmp_path):
    rng = np.random.default_rng(3)
    terms = [f"{a}{b}é" for a in "abcdefgh" for b in "XyZ"]
    rows = []
    for i in range(900):
        words = rng.choice(terms[: 3 + i % 21], rng.integers(0, 9))
        rows.append((i % 800, " 1-".join(words), ["x", None, "y"][i % 3 if i % 7 else 0], f"s{rng.integers(0, 23)}" if i % 5 else None, i))
    rows += [(1, None, "empty", "a", 0), (1, "12 !", "empty", "b", 0), (1, "few words", "empty", "c", 0)]
    schema = "doc_id long, text string, lang string, source string, rank int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in source_divergence(docs, slice_rows=50).collect()]
    con = duck(str(tmp_path.parent / "none"))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents.parquet/*.parquet')")
    assert not diff(found, con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert sum(r[0] == "empty" and r[4] == 0 for r in found) == 6
    assert source_divergence(docs.limit(0)).count() == 0


def test_merging_in_leaps_and_exact_prices():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, rng.integers(1, 3000), rng.integers(0, 900))) for _ in range(2))
        at = merged(a, b)
        assert a[at[0]].tolist() == b[at[1]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    for _ in range(1000):
        total = int(rng.integers(5, 9 * 10**15))
        count = int(rng.integers(0, total - 4))
        assert int(priced(np.int64(count), total)) == 1 + 10**9 * (count + 5) // total
