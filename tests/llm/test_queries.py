"""The digests that the queries report, against plain computations over whole tables with nulls and repeats."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece

from layerhouse.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_secret_spans(spark, folder, documents):
    kinds = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    wanted = Counter()
    for row in documents:
        found = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, (pattern, group, least)) in enumerate(kinds.items())
            for m in re.finditer(pattern, row.text or "", re.ASCII)
            if len(m[group]) >= least
        ]
        counts = Counter(n for _, n, _ in found)
        wanted[row.doc_id, counts[0], counts[1], counts[2], _sha256(",".join(span for _, _, span in sorted(found)))] += 1
    got = queries.secret_spans(spark, folder)
    assert got.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    assert Counter(tuple(r)[:5] for r in got.collect()) == wanted


def test_line_quality(spark, folder, documents):
    wanted = Counter()
    for row in documents:
        text = row.text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        wanted[row.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = queries.line_quality(spark, folder)
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = got.collect()
    assert Counter(tuple(r)[:7] for r in rows) == wanted
    assert not any(r.base_failed and r.kept for r in rows) and any(r.kept for r in rows)


def test_piece_round_trip(spark, folder, documents):
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.piece_model())
    wanted = Counter()
    for row in documents:
        ids = library.encode(row.text or "")
        wanted[row.doc_id, len(ids), _sha256(",".join(map(str, ids))), _sha256(library.decode(ids))] += 1
    assert Counter(map(tuple, queries.piece_round_trip(spark, folder).collect())) == wanted


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    last = {}
    for page, payload in pages:
        last[payload] = max(last.get(payload, page), page)
    wanted = Counter()
    for page, payload in pages:
        revisit = len(payload) >= 1000 and last[payload] != page
        kind = ("revisit", last[payload]) if revisit else ("response", None)
        wanted[page, len(payload), hashlib.sha1(payload).hexdigest(), *kind] += 1
    got = queries.archived_pages(spark, folder)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(map(tuple, got.collect())) == wanted
