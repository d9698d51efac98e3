"""Line removal against a comparison of all lines, and the whole corpus pipeline on small tables (all texts are made up)."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mallflow.llm.line_dedup import remove_repeated_lines

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def near_copies(seed: int) -> list[tuple[int, str | None]]:
    """Texts whose lines repeat each other with few or many changes, with short lines, odd white space and nulls."""
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 5, 9, 30, 80]))] for _ in range(25)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(8)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            lines.append(rng.choice([" ", "\t", "  "]).join(words))
        texts.append("\n".join([*lines, rng.choice(["", " \t", "a b"])]))
    return list(enumerate([*texts, None, "", "\n\n", texts[3]], start=-7))


def runs(line: str) -> set:
    words = line.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_lines_are_those_like_an_earlier_one(spark, seed):
    texts, earlier, want = near_copies(seed), [], {}
    for doc, text in texts:
        kept, lines = [], None if text is None else text.split("\n")
        for line in lines or []:
            own = runs(line)
            if not any(own and 100 * len(own & other) >= 80 * len(own | other) for other in earlier):
                kept.append(line)
            earlier.append(own)
        want[doc] = (None if text is None else "\n".join(kept), 0 if text is None else len(lines) - len(kept))
    table = spark.createDataFrame(random.Random(seed).sample(texts, len(texts)), "doc_id long, text string").repartition(7)
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(table).collect()} == want


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_drops_what_each_stage_is_for(spark, scratch):
    good = {i: prose(i) for i in range(40)}
    junk = {i: "#$ || " * 60 + "!!! 99" for i in range(40, 60)}
    lines = prose(0).split()
    copy = {70: " ".join([*lines[:-1], "changed."]), 71: f"{prose(500, 40)} {prose(99, 60)} {prose(501, 40)}"}
    rows = [(i, text, "en", "s", len(text)) for i, text in {**good, **junk, **copy}.items()]
    labels = [(i, int(i < 40), 0) for i in range(60)]
    write_tables(spark, scratch, rows, labels, [(1, prose(99, 60)), (2, None)])
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(good)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_pipeline_takes_odd_and_empty_tables(spark, scratch):
    odd = [(None, None, None, None, None), (1, None, "en", None, 0), (2, "", None, "s", 0), (3, " \n ", "en", "s", 3), (4, prose(1), "en", "s", 9), (4, prose(1), "en", "s", 9), (5, prose(2, 9000), "en", "s", 9)]
    write_tables(spark, f"{scratch}/odd", odd, [(4, None, None)], [(None, None)])
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{scratch}/odd").collect()}
    assert {4, 5} <= found
    write_tables(spark, f"{scratch}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
