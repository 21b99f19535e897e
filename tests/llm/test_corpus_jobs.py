"""The jobs on a data folder with odd rows, compared with plain versions of what they promise."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stratus.llm import backoff_lm, decontamination, language_id, ngram_join, packing, rule_quality, warc
from tests.conftest import data_root

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_contamination(spark, folder):
    windows = defaultdict(set)
    for item in rows(folder, "benchmark"):
        words = WORD.findall(lower(item["text"]))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(item["item_id"]))
    expected = {}
    for doc in rows(folder, "documents"):
        words, hit, items = WORD.findall(lower(doc["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc["doc_id"]] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    report = decontamination.contamination_report(spark, folder).collect()
    assert len(report) == len(expected) and {r["doc_id"]: tuple(r)[1:6] for r in report} == expected


def test_archived_pages(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in rows(folder, "pages")}
    largest = {payload: max(i for i, other in pages.items() if other == payload) for payload in set(pages.values())}
    expected = {}
    for page, payload in pages.items():
        revisit = len(payload) >= 1000 and largest[payload] != page
        expected[page] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest[payload] if revisit else None)
    read = warc.archive_round_trip(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(read) == len(expected) and {r["page_id"]: tuple(r)[1:] for r in read} == expected


def test_groups_of_near_copies(spark, folder):
    sets = {}
    for doc in rows(folder, "documents"):
        words = TOKEN.findall(lower(doc["text"]))
        sets[doc["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_duplicate_groups(spark, folder).collect()
    assert len(found) == len(sets) and {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}


def test_base_scores_of_texts(spark, folder):
    tokens = {d["doc_id"]: [*TOKEN.findall(lower(d["text"])), None] for d in rows(folder, "documents")}
    counts = Counter(t for i, text in tokens.items() if fold(i, 10) for t in text)
    total = sum(counts.values())
    chance = lambda token: math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    scored = {r["doc_id"]: r for r in backoff_lm.language_model_scores(spark, folder).collect()}
    assert scored.keys() == tokens.keys()
    for i, text in tokens.items():
        r = scored[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(i, 10) == 0, len(text), sum(counts[t] > 0 for t in text), total)
        assert r["base_score"] == pytest.approx(sum(map(chance, text)), rel=1e-9) and r["score"] <= 0
    held = [r for r in scored.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_quality_and_language_of_held_out_documents(spark, folder):
    docs = {d["doc_id"]: d for d in rows(folder, "documents")}
    quality = {r["doc_id"]: r for r in rule_quality.quality_scores(spark, folder).collect()}
    assert quality.keys() == docs.keys()
    assert all(r["held_out"] == (fold(i, 5) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for i, r in quality.items())
    judged = [quality[r["doc_id"]]["predicted"] == r["quality"] for r in rows(folder, "labels") if r["quality"] is not None and r["doc_id"] in docs and fold(r["doc_id"], 5) == 0]
    assert sum(judged) >= 0.8 * len(judged)
    languages = {r["doc_id"]: r for r in language_id.document_languages(spark, folder).collect()}
    assert languages.keys() == docs.keys() and all(r["held_out"] == (fold(i, 4) == 2) and 0 <= r["score"] <= 1 for i, r in languages.items())
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in docs[i]["text"] or "")) for i, r in languages.items())
    told = [r["lang_pred"] == docs[i]["lang"] for i, r in languages.items() if r["held_out"] and docs[i]["lang"] and r["lang_pred"] != "und"]
    assert sum(told) >= 0.9 * len(told)


def test_packed_pieces_hold_every_token_once(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    docs = rows(folder, "documents")
    assert pieces.keys() == {d["doc_id"] for d in docs}
    for doc in docs:
        ids, at = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            part = ids[at : at + r["length"]]
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            at += r["length"]
        assert at == len(ids)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 2048
