"""Token files, tokenizer alignment and vector clusters, each against a plain version of itself."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mallflow.llm.text_units import separable, text_units
from mallflow.llm.token_alignment import align_tokenizers, byte_alphabet
from mallflow.llm.token_files import from_planes, read_documents, read_token_files, to_planes, write_token_files
from mallflow.llm.vector_clusters import candidate_centroids, cluster_vectors, hilbert_keys, whole_vectors
from mallflow.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Extra columns have names that the operators use themselves.
DOCS = "doc_id long, text string, start string, task int, place binary, block string"


def odd_texts() -> list[str | None]:
    """Texts made up for the test: odd white space, rare characters, special tokens, and a very long one."""
    rng = random.Random(5)
    words = ["mall", "naïve", "日本語", "🎉👩‍👩‍👧", "it's", "12345", "\n", "\t x", "  ", " \n  b", "a  b", " ", "x\x1f y", "<|endoftext|>", "<s>", "�"]
    mixed = ["".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n"]) for _ in range(60)) for _ in range(40)]
    long = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(60_000))
    return [None, "", " ", "   ", "\n", "end ", "end \n ", " x", "already▁there", "é" * 5000, *mixed, mixed[0], long]


def documents(spark, texts):
    rows = [(i * 3 - 5, text, "s", 1, b"p", "b") for i, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_units_are_the_text_and_encode_like_it():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text in filter(None, odd_texts()):
        units = text_units(text)
        assert "".join(units) == text
        ids = [i for x in tokenizer.encode_batch(units, add_special_tokens=False) for i in x.ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert separable(["a", " a", "  "]) and not separable(["a", "of the"])


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_planes_round_trip(size):
    ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert (from_planes(to_planes(ids), size) == ids).all()


def test_token_files_hold_every_document_in_order(spark):
    texts = odd_texts()
    files = write_token_files(documents(spark, texts), TOKENIZER, work_dir(spark, "test"), file_ids=1_000)
    assert files.count() > 2
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert [r["doc_id"] for r in rows] == [i * 3 - 5 for i in range(len(texts))]
    assert [r["ids"] for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(ids, "<u4")) for ids in want]


def test_token_files_with_null_and_equal_ids_or_no_rows(spark):
    rows = [(None, "none"), (7, "b"), (7, "a"), (7, "a"), (1, None)]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, work_dir(spark, "test"))
    found = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 7, 7, 7]
    assert sum(r["n_tokens"] for r in found) == found[-1]["start"] + found[-1]["n_tokens"]
    empty = write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, work_dir(spark, "test"))
    assert read_token_files(empty).count() == 0


def test_a_broken_token_file_is_refused(tmp_path):
    path = tmp_path / "part.ids"
    path.write_bytes(b"IDPLANE1 and then the writer stopped")
    with pytest.raises(ValueError, match="whole file"):
        list(read_documents(str(path)))


def plain_alignment(texts):
    """Every pair of tokens that overlap, found byte by byte."""
    a, b = Tokenizer.from_file(TOKENIZER), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    alphabet, names = byte_alphabet(), {i: token for token, i in a.get_vocab().items()}

    def piece(i):
        word = b.id_to_piece(i)
        return bytes.fromhex(word[3:5]) if word.startswith("<0x") else word.replace("▁", " ").encode()

    found = []
    for text in texts:
        ids = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        parts = [bytes(alphabet[c] for c in names[i]) for i in ids[0]], [piece(i) for i in ids[1]]
        if not text or any(b"".join(x) != f" {text}".encode() for x in parts):
            found.append((0, 0, 0, []))
            continue
        owners = [np.repeat(np.arange(len(x)), [len(p) for p in x]).tolist() for x in parts]
        ends = [set(np.cumsum([len(p) for p in x]).tolist()) for x in parts]
        found.append((len(ids[0]), len(ids[1]), len(ends[0] & ends[1]), [(ids[0][i], ids[1][j]) for i, j in set(zip(*owners))]))
    return found


def test_alignment_matches_a_plain_version(spark):
    texts = odd_texts()
    rows = sorted(align_tokenizers(documents(spark, texts), TOKENIZER, PIECES).collect(), key=lambda r: r["doc_id"])
    want = plain_alignment(texts)
    counts = Counter(pair for *_, links in want for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    for row, (n_a, n_b, n_groups, links) in zip(rows, want, strict=True):
        best = sum(counts[pair] == highest[pair[0]] for pair in links)
        assert tuple(row)[1:7] == (n_a, n_b, n_groups, len(links), best, sum(counts[pair] for pair in links))
        assert (row["groups_sha256"] == "") == (n_a == 0)


def test_alignment_of_no_rows_and_of_repeated_ids(spark):
    assert align_tokenizers(documents(spark, []), TOKENIZER, PIECES).count() == 0
    same = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two")], "doc_id long, text string")
    rows = align_tokenizers(same, TOKENIZER, PIECES).collect()
    assert len(rows) == 3 and {r["count_sum"] for r in rows} == {6}


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    grid = np.indices([1 << bits] * axes).reshape(axes, -1).T
    keys = [row.tobytes() for row in hilbert_keys(grid, bits)]
    assert len(set(keys)) == len(grid)
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_clusters(vectors, centroids, rounds):
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        own = distances.argmin(1)
        if step < rounds:
            centroids = np.stack([vectors[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own, distances.min(1), centroids


@pytest.mark.parametrize("spread", [40, 3, 1 << 24])
def test_clusters_match_a_plain_version(spark, spread):
    """With ties, equal vectors, an equal pair of first centroids, and values too large for exact floating point."""
    rng = np.random.default_rng(spread)
    vectors = np.concatenate([rng.integers(-spread, spread, (900, 5)), np.zeros((700, 5), np.int64)])
    first = vectors[[0, 1, 1, 2, 1000, 3]]
    rows = spark.createDataFrame([(i, v.tolist(), 0.5) for i, v in enumerate(vectors)], "vec_id long, vector array<int>, distance double")
    found = sorted(cluster_vectors(rows.drop("distance"), first.tolist(), 3).collect())
    own, distances, centroids = plain_clusters(vectors, first, 3)
    assert [(r["cluster"], r["distance"], r["centroid"]) for r in found] == [(k, d, centroids[k].tolist()) for k, d in zip(own, distances)]
    assert {r["inertia"] for r in found} == {distances.sum()}
    assert {(r["cluster"], r["cluster_inertia"]) for r in found} == {(k, distances[own == k].sum()) for k in set(own.tolist())}


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for _ in range(200):
        points, centroids = rng.integers(0, 30, (20, 3)) + rng.integers(0, 200, 3), rng.integers(0, 230, (12, 3))
        left = candidate_centroids(points.min(0), points.max(0), centroids)
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert set(np.nonzero(distances == distances.min(1)[:, None])[1]) <= set(left)
        ruled_out += len(centroids) - len(left)
    assert ruled_out > 1000


def test_only_whole_finite_vectors_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [0.5]), (4, [0.5, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (None, [1.0, 1.0]), (8, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, vector int")
    kept = whole_vectors(table, width=2, scale=64)
    assert {(r[0], tuple(r[1])) for r in kept.collect()} == {(1, (32, -1)), (None, (64, 64))}
    assert cluster_vectors(kept, [[0, 0]], 2).count() == 2
    assert cluster_vectors(kept.limit(0), [[0, 0]], 2).count() == 0
    assert cluster_vectors(kept.limit(0), [], 2).count() == 0


def test_vectors_beyond_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError, match="exact distances"):
        cluster_vectors(whole_vectors(table, width=2, scale=64), [[0, 0]], 1)
