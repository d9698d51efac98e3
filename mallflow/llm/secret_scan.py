"""Finding passwords, keys and tokens in texts.

Known forms are found by patterns. Beyond them, a string near a word such as "secret" is reported if it is new:
if a compressor that already knows the text around it, and the names that such texts use, still needs nearly all of
its bytes to write it down. Names and prose compress away; random keys don't.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.llm.words import text_blocks

# Kinds of findings in the order in which they are listed where they start together.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
SENSITIVE = r"(?i)passw|passphrase|secret|token|credential|api.?key|private.?key|access.?key|bearer|authorization"
_SENSITIVE = re.compile(SENSITIVE[4:], re.ASCII | re.IGNORECASE)
# Each sensitive word holds one of these; looking for them first is faster.
STEMS = ("passw", "passphrase", "secret", "token", "credential", "key", "bearer", "authorization")
_LETTER = re.compile("[A-Za-z]")
_STRING = re.compile(r"[A-Za-z0-9+/_=.-]{12,}")

_HEX_BYTE = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
# Ordinary lines about accounts and machines, so that the compressor knows such words in small tables too. All made up.
USUAL = [
    "The password of this account was changed by the administrator on Monday and must not be shared with anybody.",
    "Set the environment variable ACCESS_TOKEN before starting the service-account-manager on the production host.",
    "def get_user_by_name(self, username, default=None): return self.repository.find_by_name(username) or default",
    "export CONFIG_FILE=/etc/application/config.yaml; curl -H 'Authorization: Bearer' https://api.example.com/v1/users",
    "The international organisation is responsible for the administration of the credentials of its members.",
    "private static final Logger LOGGER = LoggerFactory.getLogger(ConfigurationManager.class); // see documentation",
    "Please contact customer-support@mail.example.org or call the telephone number in the directory of the department.",
    "import org.apache.commons.configuration; const secretName = process.env.DATABASE_CONNECTION_STRING || undefined;",
    "db-primary.internal.example.net, web-server-01.us-east.example.com and backup-storage.local are reachable by name.",
    "Wolverhampton, Northamptonshire, Massachusetts and Gloucestershire are names of places with many characters.",
]
DICTIONARY_BYTES = 16_384
CONTINUED = 0.7
AROUND = 256  # characters of text on each side that the compressor knows, and in which a sensitive word is near


def name_dictionary(docs: DataFrame, most: int = 4000) -> bytes:
    """A compression dictionary of what texts with sensitive words usually hold, from ``docs(text)``.

    It is trained on ``USUAL`` and the words these texts use most, at most 4,000 of 40 letters. Training tells the compressor
    how common each letter is, so that it spends few bits on unknown words too.
    """
    words = docs.where(F.col("text").rlike(SENSITIVE)).select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{3,40}"), F.lit(0))).alias("word"))
    common = [r["word"] for r in words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(most).collect()]
    lines = USUAL + [" ".join(common[i : i + 12]) for i in range(0, len(common), 12)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, [line.encode() for line in lines]).as_bytes()


def known_spans(text: str, long_hex: bool = True) -> list[tuple[int, int, int]]:
    """Places of known forms as (start, place in ``KINDS``, end); ``long_hex`` may rule out hexadecimal strings."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if long_hex:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], compressor: zstandard.ZstdCompressor, novelty: float) -> list[tuple[int, int, int]]:
    """Strings near sensitive words that aren't known forms and cost ``novelty`` compressed bytes a character or more.

    Strings with fewer than three letters are left out: they are dates, addresses, or numbers of phones and cards.
    Near is on either side, across line breaks. A string that directly follows a found one counts as near too, since
    long keys are written in several lines. It need cost only ``CONTINUED`` bytes a character: between other lines of a
    key the compressor knows its letters, which leaves the 6 bits that each of 64 letters has.
    """
    lower = text.lower()
    if not any(stem in lower for stem in STEMS):
        return []
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    if not words:
        return []
    starts, reach = [a for a, _, _ in known], list(accumulate((b for _, _, b in known), max))
    found, word, last = [], 0, None
    for m in _STRING.finditer(text):
        start, end = m.span()
        while word < len(words) and words[word][1] + AROUND < start:
            word += 1
        near = word < len(words) and words[word][0] <= end + AROUND
        follows = last is not None and not any(map(str.isalnum, text[last:start]))
        last = None
        before_end = bisect_left(starts, end)
        if (near or follows) and len(_LETTER.findall(m[0])) >= 3 and (before_end == 0 or reach[before_end - 1] <= start):
            before, after = text[max(0, start - AROUND) : start].encode(), text[end : end + AROUND].encode()
            extra = len(compressor.compress(before + after + m[0].encode())) - len(compressor.compress(before + after))
            if extra >= (min(novelty, CONTINUED) if follows else novelty) * (end - start):
                found.append((start, 3, end))
                last = end
    return found


def _rows_with_long_hex(column: pa.Array) -> np.ndarray:
    """Whether a text may hold 24 hexadecimal digits in a row."""
    maybe = np.zeros(len(column), bool)
    for first, data, offsets in text_blocks(column):
        other = np.concatenate(([-1], np.flatnonzero(~_HEX_BYTE[data]), [len(data)]))
        long = np.flatnonzero(np.diff(other) > 24)
        for a, b in zip(other[long] + 1, other[long + 1] - 1):
            maybe[first + np.searchsorted(offsets, a, "right") - 1 : first + np.searchsorted(offsets, b, "right")] = True
    return maybe


def find_secrets(docs: DataFrame, novelty: float = 0.87) -> DataFrame:
    """Find secrets in each text of ``docs(doc_id, text, ...)``.

    Returns ``(doc_id, findings)`` for every row, with ``findings`` an array of ``(kind, start, end)`` in
    characters, ``end`` exclusive, by start and then in the order of ``KINDS``. It is empty for null and empty
    texts. Rows with null or repeated ids are treated like others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(name_dictionary(docs.select("text")))
    findings = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value), write_content_size=False)
        for batch in batches:
            rows = []
            for text, long_hex in zip(batch.column(1), _rows_with_long_hex(batch.column(1))):
                text = text.as_py() or ""
                spans = known_spans(text, bool(long_hex))
                spans = sorted(spans + novel_spans(text, spans, compressor, novelty))
                rows.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, findings)], ["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, findings array<struct<kind: string, start: int, end: int>>")


def secret_findings(spark, folder: str) -> DataFrame:
    """Secrets in all texts of the table ``documents``: how many of each kind, and where."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda items: F.array_join(F.transform(items, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    known = F.filter("findings", lambda x: x.kind != "novel")
    number = lambda kind: F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed("findings").alias("spans"))
