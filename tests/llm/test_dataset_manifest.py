import hashlib

import pytest
from pyspark.sql import functions as F

from bucketmerge.llm.dataset_manifest import prove_records

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def whole_tree(leaves):
    """Every level of a tree, and each leaf's siblings level by level."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, i in zip(siblings, at, strict=True):
            start = i // 8 * 8
            path.append(("".join(level[start:i]), "".join(level[i + 1 : start + 8])))
        level, at = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(b"" if row[2] is None else b"=" + row[2].encode(), []).append((row[0], leaf(row)))
    trees = {g: whole_tree([d for _, d in sorted(members)]) for g, members in sorted(groups.items())}
    root, upper = whole_tree([subroot for subroot, _ in trees.values()])
    out = []
    for (g, (subroot, siblings)), above in zip(trees.items(), upper, strict=True):
        out += [(key, d, subroot, root, tuple(path + above)) for (key, d), path in zip(sorted(groups[g]), siblings, strict=True)]
    return sorted(out)


def records():
    """Invented records: one large group, sizes around powers of eight, groups of one, odd names and repeated rows."""
    rows, key = [], 0
    for lang, n in [("en", 700), ("de", 64), ("es", 65), ("fr", 9), (None, 8), ("", 1), ("É", 1), ("z", 2), ("=", 3), ("pt", 1), ("it", 1)]:
        for _ in range(n):
            key += 7
            rows.append((key % 1009, "web" if key % 5 else None, lang, key, ["Some TEXT é", "", None][key % 3], "x", 1))
    return rows + [rows[3]] * 2


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_matches_a_tree_built_in_memory(spark, levels):
    rows = records()
    out = prove_records(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=levels).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in out) == expected(rows)


def test_changed_records_are_found(spark):
    docs = spark.createDataFrame(records(), SCHEMA)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    out = prove_records(docs.withColumn("received", F.struct(*fields, changed.alias("text"))), received="received")
    wrong = {(r[0], leaf(r)) for r in records() if r[0] % 4 == 0 and r[4] and r[4] != r[4].lower()}
    rows = out.collect()
    assert {(r.doc_id, r.leaf) for r in rows if not r.verified} == wrong
    assert all((r.folded_root == r.root) == r.verified for r in rows)


def test_none_and_one_record(spark):
    assert prove_records(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prove_records(spark.createDataFrame([records()[0]], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == leaf(records()[0]) and only.proof == []
