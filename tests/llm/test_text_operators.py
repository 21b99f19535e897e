"""Corpus operators on small made-up rows, against brute force, exact round trips and held-out rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import backoff_lm, common, decontamination, language_id, line_dedup, ngram_join, packing, rule_quality, vector_duplicates, warc, wrappers


def words(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bcdfgklmnprst" for b in ("a", "eno", "ilt", "oru")], k=count))


LONG = words(1, 90)
ODD = [(1, LONG), (2, LONG), (3, LONG.replace(LONG.split()[40], "changed", 1)), (4, ""), (5, None), (6, "two words"), (7, "TWO  words"), (8, words(8, 6000)), (None, words(9, 70)), (6, "two words")]


@pytest.fixture(scope="module")
def docs(spark):
    # `key`, `n` and `node` clash with names that the operators could use themselves.
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in ODD], "doc_id long, text string, key int, n string, node long").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_exact_and_proximate_benchmark_phrases(spark, docs, empty):
    quoted = " ".join(LONG.split()[20:40])
    items = spark.createDataFrame([(1, quoted), (2, "two words"), (3, None), (4, ""), (5, words(77, 30)), (1, quoted)], "item_id long, text string")
    found = {(r["id"], r["n_words"]): r for r in decontamination.find_matches(decontamination.build_index(docs), items).collect()}
    assert found[1, 90]["n_hit"] == 20 and [(m["item_id"], m["start"], m["length"], m["exact"]) for m in found[1, 90]["matches"]] == [(1, 20, 20, True)]
    assert found[7, 2]["n_hit"] == 2 and found[4, 0]["n_hit"] == found[5, 0]["n_hit"] == 0
    assert decontamination.find_matches(decontamination.build_index(docs), items, block_bytes=40).agg(F.sum("n_hit")).first()[0] == sum(r["n_hit"] for r in decontamination.find_matches(decontamination.build_index(docs), items).collect())
    assert decontamination.find_matches(decontamination.build_index(empty), items).count() == 0
    gap = spark.createDataFrame([(1, "one two EXTRA three four")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    near = lambda slop: decontamination.find_matches(decontamination.build_index(gap), item, slop=slop).first()["matches"]
    assert near(0) == [] and [m["exact"] for m in near(1)] == [False]


def test_later_copies_of_long_runs_are_deleted(spark, empty):
    run = "\n".join(words(k, 20) for k in (3, 4, 5))
    rows = [(2, f"intro b\n{run}\nend b"), (1, f"intro a\n{run}\nend a"), (3, run), (4, words(3, 20)), (5, None), (6, ""), (7, f"{words(4, 20)}\n\n{words(5, 20)}")]
    found = {r["doc"]["doc_id"]: (r["text"], r["deleted_lines"]) for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[1][1], 0), 2: ("intro b\nend b", 3), 3: ("", 3), 4: (rows[3][1], 0), 5: (None, 0), 6: ("", 0), 7: (rows[6][1], 0)}
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_white_space_at_line_ends_does_not_tell_copies_apart(spark):
    lines = [words(k, 20) for k in (3, 4, 5)]
    rows = [(1, "\n".join(lines)), (2, "\r\n".join(lines)), (3, "\t\n\t".join(lines)), (4, "\u00a0\n\u3000".join(lines))]
    found = {r["doc"]["doc_id"]: r["deleted_lines"] for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 0, 2: 3, 3: 3, 4: 3}


def without_later_copies(rows, least):
    """The lines that stay of each (id, lines), by looking at every pair of runs."""
    size = lambda lines: sum(len(x.split()) for x in lines)
    seen, gone = {}, set()
    for i, lines in sorted(rows):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                # The shortest runs of enough words from here on or up to here; longer ones are unions of these.
                if size(run) >= least and (size(run[:-1]) < least or size(run[1:]) < least):
                    doc, first = seen.setdefault(run, (i, a))
                    if doc != i or a >= first + len(run):
                        gone |= {(i, k) for k in range(a, b)}
    return {i: [x for k, x in enumerate(lines) if (i, k) not in gone] for i, lines in rows}


def test_line_deduplication_equals_a_look_at_every_pair_of_runs(spark):
    line, draw = words(3, 20), random.Random(4)
    some = [words(k, n) for k, n in enumerate((5, 20, 20, 30, 60))]
    rows = [(0, [line] * 6), (1, [line, some[0]] * 7), *((i, draw.choices(some, k=draw.randrange(1, 14))) for i in range(2, 40))]
    found = line_dedup.deduplicate_lines(spark.createDataFrame([(i, "\n".join(x), 1, "x") for i, x in rows], "doc_id long, text string, first int, key string")).collect()
    assert {r["doc"]["doc_id"]: r["text"].split("\n") if r["text"] else [] for r in found} == without_later_copies(rows, 50)
    assert without_later_copies(rows[:1], 50) == {0: [line] * 3}


def test_address_that_ends_in_the_version_string(spark, tmp_path):
    rows = [(1, "http://a/WARC/1.1", "one"), (2, "http://a/WARC/1.1\r\n", "WARC/1.1\r\ntwo"), (3, "WARC/1.1/x", "WARC/1.1")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r["page_id"]: r["payload_digest"] for r in warc.archive_round_trip(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha1(html.encode()).hexdigest() for i, _, html in rows}


def test_archive_round_trip(spark, tmp_path):
    long = "é<p>WARC/1.1\r\n\r\n" + words(5, 3000)
    rows = [(1, "http://a/", long), (2, "http://a/", long), (3, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", "x" * 1500)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), segment_chars=1000)
    found = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    assert len(found) == 6 and all(r["complete"] for r in found.values())
    assert bytes(found[2]["payload"]).decode() == long and found[2]["record_type"] == "response"
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload_bytes"], found[1]["digest"]) == ("revisit", 2, len(long.encode()), hashlib.sha1(long.encode()).hexdigest())
    assert bytes(found[3]["payload"]) == b"" and found[5]["record_type"] == found[4]["record_type"] == "response"
    assert warc.dechunk(b"5\r\nabc") is None and warc.dechunk(b"3;x=y\r\nabc\r\n0\r\n\r\n") == b"abc"


def test_similar_documents_equal_brute_force(spark, docs, empty):
    found = sorted(((r["id"], r["size"], r["component"]) for r in ngram_join.similar_documents(docs).collect()), key=str)
    sizes = {i: s for i, s, _ in found}
    assert sizes[1] == 86 and sizes[4] == sizes[5] == 0 and sizes[6] == 1
    groups = {i: c for i, _, c in found}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, None: None} and len(found) == len(ODD)
    assert ngram_join.similar_documents(empty).count() == 0
    base = words(50, 120).split()
    texts = {k: [w if random.Random(k * 1000 + i).random() > 0.02 * (k % 4) else f"x{k}" for i, w in enumerate(base)] for k in range(40)}
    sets = {k: {tuple(t[i : i + 5]) for i in range(len(t) - 4)} for k, t in texts.items()}
    label = {k: k for k in texts}
    for _ in texts:
        label = {a: min(label[b] for b in texts if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) for a in texts}
    many = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    assert {r["id"]: r["component"] for r in ngram_join.similar_documents(many).collect()} == label


def test_main_text_by_wrapper(spark):
    page = lambda k: f"<html><head><title>t{k}</title><script>var a='<p>x</p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use {k}</div><article><h1>Head {k}</h1><p>one&amp;<b>two</b>  three<p>four {k}</article><footer>f</footer>"
    rows = [(k, "http://h/x", page(k)) for k in range(5)] + [(9, None, None), (10, "bad", ""), (11, "http://h/", "<p>plain</p> text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()}
    assert found == {k: f"Head {k} one&two three four {k}" for k in range(5)} | {9: "", 10: "", 11: "plain text"}
    assert wrappers.expression(wrappers.infer_wrapper(["<ul><li>a</li><li>b</li></ul>", "<ul><li>c</li></ul><hr>"])).endswith("(<hr>)?")


def test_lines_that_a_host_repeats_in_its_articles_are_not_main_text(spark):
    page = lambda k: f"<body><article><h1>Head {k}</h1><p>{words(k, 9)}</p><p>{words(k + 50, 30)}</p><p>Diesen <a href='/{k}'>Beitrag</a> teilen</p></article></body>"
    pages = spark.createDataFrame([(k, "http://h/x", page(k)) for k in range(6)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()}
    assert found == {k: f"Head {k} {words(k, 9)} {words(k + 50, 30)}" for k in range(6)}


def test_all_pages_of_a_host_shape_its_wrapper(spark):
    plain = lambda k: f"<body><div><p>Zur Startseite</p></div><h1>Head {k}</h1><div>{words(k, 20)}</div></body>"
    article = lambda k: f"<body><p>Menü</p>\n<article><h1>Head {k}</h1><div>{words(k, 20)}</div></article></body>"
    # Of every page there are twelve copies, so any dozen rows chosen by a hash hold a single page.
    rows = [(100 * copy + k, article(k) if k % 6 == 0 else plain(k)) for k in range(24) for copy in range(12)]
    pages = spark.createDataFrame([(k, "http://h/x", p) for k, p in rows], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()}
    assert found == {k: f"Head {k % 100} {words(k % 100, 20)}" for k, _ in rows}


def test_quality_rules_on_held_out_texts(spark, empty):
    rows = [(k, words(k, 60) if k % 3 else words(k, 60).upper() + " !!! ###") for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r["doc"]["doc_id"]: r["score"] for r in rule_quality.score_quality(docs, labels).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert all((found[k] >= 0.3) == (k % 3 > 0) for k in range(150, 300))
    assert rule_quality.score_quality(empty, labels).count() == 0 and rule_quality.score_quality(docs, labels.where("false")).count() == 302


def test_languages_of_held_out_texts(spark, empty):
    text = lambda k: " ".join(random.Random(k).choices(["the", "thing", "with", "and"] if k % 2 else ["der", "schön", "nicht", "über"], k=60))
    docs = spark.createDataFrame([(k, text(k), "en" if k % 2 else "de") for k in range(80)] + [(90, None, "en"), (91, "12 !", None)], "doc_id long, text string, lang string")
    found = {r["id"]: r["lang"] for r in language_id.identify_languages(docs, language_id.train_network(docs.where("doc_id < 40"))).collect()}
    assert all(found[k] == ("en" if k % 2 else "de") for k in range(40, 80)) and found[90] == found[91] == "und"
    assert language_id.train_network(docs.where("false")) is None and language_id.identify_languages(empty, None).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    r = random.Random(3)
    base = [[r.gauss(0, 1) for _ in range(16)] for _ in range(20)]
    rows = [(k, [x + r.gauss(0, 0.12) for x in base[k % 20]]) for k in range(100)] + [(100, base[0]), (101, base[0]), (102, None), (103, [0.0] * 16), (104, [None] + [1.0] * 15), (105, [float("nan")] * 16), (106, [1.0, 2.0])]
    sound = [(k, v) for k, v in rows if k < 102 or k == 106]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    linked = {k: {m for m, w in sound if m != k and len(w) == len(v) and dot(v, w) >= 0.9 * (dot(v, v) * dot(w, w)) ** 0.5} for k, v in sound}
    label = {k: k for k, _ in rows}
    for _ in range(10):
        label = {k: min([label[k], *(label[m] for m in linked.get(k, ()))]) for k in label}
    found = vector_duplicates.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {x["id"]: (x["n_links"], x["component"]) for x in found} == {k: (len(linked.get(k, ())), label[k]) for k, _ in rows}


@pytest.mark.parametrize("hashes", [2, 3, 4, 5])
def test_pairs_at_the_threshold_meet_with_any_number_of_hashes(hashes):
    x, y = np.random.default_rng(7).standard_normal((2, 2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.9 * x + 0.19**0.5 * y / np.linalg.norm(y, axis=1)[:, None]
    tables = max(8, vector_duplicates.tables_for(0.999, 0.9, 64, hashes))
    a, b = (vector_duplicates.buckets(v, tables, hashes) for v in (x, y))
    assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(a, b)]) >= 0.995


def test_packed_tokens_are_the_tokenizers(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs.where("doc_id IS NOT NULL AND doc_id != 6"), path).collect()
    for doc, text in ODD:
        if doc not in (None, 6):
            held = b"".join(bytes(p["tokens"]) for p in sorted((p for p in pieces if p["id"] == doc), key=lambda p: p["start"]))
            assert list(memoryview(held).cast("I")) == [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["tokens"]) // 4
        assert at <= 2048
    assert packing.pack_documents(empty, path).count() == 0
    odd = "a\x01b \x01 it's \u00a0É12 <|endoftext|> \u0301x"
    assert list(memoryview(packing.WordTokenizer(path)([odd.encode()], 1)[0]).cast("I")) == [*Tokenizer.from_file(path).encode(odd, add_special_tokens=False).ids, 1]


def test_language_model_prefers_what_it_has_read(spark, docs, empty):
    found = backoff_lm.score_texts(docs, F.col("doc_id") != 2).collect()
    scores = {(r["id"], r["n_tokens"]): r for r in found}
    assert len(found) == len(ODD) and scores[4, 1]["n_known"] == 1 and scores[5, 1]["score"] <= 0
    assert scores[2, 91]["score"] > scores[2, 91]["base_score"] and scores[2, 91]["n_known"] == 91
    assert backoff_lm.score_texts(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b"), (2, "a c")], "doc_id long, text string")
    scored = {r["id"]: r["score"] for r in backoff_lm.score_texts(one, F.col("doc_id") == 1).collect()}
    assert scored[1] > scored[2]


def test_pipeline_keeps_columns_and_one_copy(spark, tmp_path):
    import corpus_pipeline

    text = words(30, 200)
    rows = [(1, text, "en"), (2, text.replace(" ", "  ", 1), "en"), (2, text.replace(" ", "  ", 1), "en"), (3, words(31, 90), None), (None, words(32, 80), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None"]
    assert corpus_pipeline.drop_repeated_lines(spark, docs, "").columns == docs.columns


def test_quotes_headings_and_comments_in_pages(spark):
    page = lambda i: (
        f"<body><nav>Menu</nav><article><h2>Summary</h2><p data=it's>{words(i, 30)} don't</p><p title='a > b'>{words(100 + i, 20)}</p><p>Share this page</p>"
        f"<article class='comment-body'><p>reader {words(200 + i, 5)}</p></article></article></body>"
    )
    pages = spark.createDataFrame([(i, "http://a/x", page(i)) for i in range(12)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()}
    assert found == {i: f"Summary {words(i, 30)} don't {words(100 + i, 20)}" for i in range(12)}


def test_names_with_another_meaning_do_not_hide_parts_of_an_article():
    page = lambda name: f"<article><p>one</p><div class='wide {name}'>two</div></article>"
    assert {n: wrappers.main_text(page(n), set()) for n in ("related-work", "related", "related-posts", "unrelated", "share-buttons")} == {
        "related-work": "one two", "related": "one", "related-posts": "one", "unrelated": "one two", "share-buttons": "one",
    }


@pytest.mark.parametrize("parts", [2, 9, 40])
@pytest.mark.parametrize("copies", [2, 3, 7])
def test_repeated_groups_of_any_length_are_folded(parts, copies):
    group = "".join(f"<h{1 + k * k % 6} class='c{k % 7}'>" for k in range(parts)) + "<hr>"
    nodes = wrappers.nodes_of(wrappers.parts_of("<ul>" + group * copies + "<table>"))
    assert [len(n.group) for n in nodes] == [0, parts + 1, 0]
