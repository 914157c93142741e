"""The corpus operators against brute force, exact round trips and odd rows.

All texts, addresses and numbers are made up for these tests."""

import math
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transitlake.llm.html_text import page_texts, visible_text
from transitlake.llm.language_model import document_likelihood
from transitlake.llm.minhash_dedup import drop_near_duplicates, minhash_groups
from transitlake.llm.packing import best_fit, pack_documents
from transitlake.llm.personal_data import find_personal_data, spans_text, without_personal_data
from transitlake.llm.projection_dedup import projection_groups
from transitlake.llm.quality import CHUNK, WIDTH, ByteNetwork, good_documents, quality_scores, train
from transitlake.llm.source_mixing import mix_sources, mixed_documents
from transitlake.llm.token_counts import document_token_counts
from transitlake.llm.token_ids import WordEncoder, read_text, tokenizer_file
from transitlake.llm.topk_search import top_k, whole_numbers

DOC = "doc_id long, text string, source string, spans string, component int"


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty and long texts, repeated rows and clashing column names."""
    rng = random.Random(1)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [f"{text} {sentence(rng, 3)}" for text in base[:4]]
    texts = [*base, *near, base[5], base[5].upper(), None, "", " \t\n", "two words", "two words", sentence(rng, 30_000)]
    rows = [(i, text, [None, "b", "a"][i % 3], "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], DOC).repartition(3).persist()


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_minhash_groups_match_all_pairs(docs):
    rows = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in rows}
    for _ in rows:  # the smallest id spreads along the links
        for a, b in combinations(rows, 2):
            if rows[a] and rows[b] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = minhash_groups(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (None, True)
        else:
            assert (row.n_shingles, row.component_id) == (len(rows[row.doc_id]), group[row.doc_id])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))


def test_texts_that_share_an_id_are_different_documents(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 40) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[1]), (3, texts[3]), (4, f"{texts[3]} more"), (5, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([*rows[:3], rows[4], *rows[6:]], key=str)
    found = {(r.doc_id, r.component_id) for r in minhash_groups(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)}


def test_personal_data_spans_and_context(spark):
    known = [(i, f"é contact: user{i}@mail.example.com.", "x") for i in range(4)]
    rows = [*known, (9, "contact: desk-42 and 10.0.0.256 or 10.0.0.255", "x"), (10, None, "x"), (11, "", "x"),
            (12, "a@b.c_d@e.fr +1 (555) 555-0100", "x"), (13, "4111 1111 1111 1111 but not 4111 1111 1111 1112", "x"),
            (14, "1 " * 20_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: (r.base, r.all) for r in find_personal_data(docs, ["doc_id"]).select(
        "doc_id", spans_text(F.col("_base")).alias("base"), spans_text(F.col("_spans")).alias("all")).collect()}
    assert found[0] == ("email:11:33",) * 2
    assert found[9] == ("ip:35:45", "context:9:16,ip:35:45")
    assert found[10] == found[11] == found[14] == ("", "")
    assert found[12][0] == "email:0:5,email:5:12,phone:13:30"
    assert found[13][0] == "card:0:19"
    masked = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert masked[9] == "contact: [context] and 10.0.0.256 or [ip]"
    assert masked[10] is None


def test_words_around_known_values_reveal_others(spark):
    rng = random.Random(9)
    rows = [f"{sentence(rng, 5)} you can reach me at user{i}@mail.example.com any time {sentence(rng, 4)}" for i in range(60)]
    rows += [f"{sentence(rng, 5)} build {rng.randrange(10**6)}.{i} at {rng.randrange(1000, 9999)} {sentence(rng, 9)}" for i in range(150)]
    rows += ["you can Reach me at  jane.doe any time, not at 4711.08", "we reach the build 4712.33 at noon"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    masked = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert masked[210] == "you can Reach me at  [context] any time, not at 4711.08"
    assert masked[211] == rows[211]
    assert all("[email]" in masked[i] for i in range(60)) and all(masked[i] == rows[i] for i in range(60, 210))


def plain_spans(text):
    """Spans found by shape, as the expressions are stated, with Python's own matching."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)}
    found = [(m.start(), place, m.end(), kind) for place, (kind, (pattern, right)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if right(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_spans_found_by_shape_match_plain_expressions(spark):
    rng = random.Random(10)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "+1 (555) 555-0100",
              "+49.30", "a.b@c.de", "x@y", "@", "+", "é", "\U0001f600", " ", " ", ", ", "\n", "7", "00", "b@c.d@e.f", "-", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 200))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs, ["doc_id"]).select("doc_id", spans_text(F.col("_base")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: plain_spans(text) for i, text in enumerate(texts)}


def test_mixing_meets_targets_and_repeats(docs):
    first, again = (sorted(mix_sources(docs).collect(), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count()
    sources = {r.source: r for r in first}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r.source_size for r in sources.values()))
    for source, one in sources.items():
        taken = [r.size * r.copies for r in first if r.source == source]
        assert abs(sum(taken) - one.target) <= max(r.size for r in first if r.source == source)
    assert all(0 <= r.copies <= 2 for r in first)
    assert mixed_documents(docs).count() == sum(r.copies for r in first)


def test_repeated_rows_do_not_move_a_source_off_its_target(spark):
    rows = [(None if i < 50 else i, "s", "word " * 100) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs, weights=(1,), share=1.23).collect()
    assert len(mix) == 150
    assert abs(sum(r.size * r.copies for r in mix) - 1.23 * 15_000) < 100
    taken = mixed_documents(docs, weights=(1,), share=1.23)
    assert taken.count() == sum(r.copies for r in mix)
    assert taken.where("doc_id IS NULL").count() == sum(r.copies for r in mix if r.doc_id is None)


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = pack_documents(docs, tokenizer_file()).toPandas()
    for row in docs.where("doc_id <> 3 AND doc_id IS NOT NULL").collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
    pieces["n"] = pieces.ids.map(len) // 4
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.n.sum() <= 4096
        assert (sequence.offset == sequence.n.cumsum() - sequence.n).all()


def test_words_encode_as_the_tokenizer_encodes_them():
    from tokenizers import Tokenizer

    letters = "".join(c for c in map(chr, range(0x20, 0x250)) if not c.isspace())
    rng = random.Random(12)
    words = [*letters, *(a + b for a in "aé." for b in letters), "ação", "œuvre,", "größe..", "ÉTÉ", "it's", "ﬁ", "été2", "日本"]
    words += ["".join(rng.choices(letters[60:], k=rng.randrange(1, 9))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids, ends = WordEncoder(read_text(tokenizer_file())).encode(pa.array(words))
    for word, a, b in zip(words, ends, ends[1:], strict=False):
        assert ids[a:b].tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_best_fit_takes_the_tightest_window():
    assert best_fit([7, 6, 3, 2, 1], window=10) == [[0, 2], [1, 3, 4]]


def test_language_model_counts_and_scores(docs):
    rows = document_likelihood(docs).collect()
    end = object()
    words = {r.doc_id: [*(re.sub("[A-Z]", lambda c: c[0].lower(), r.text or "").encode().split()), end]
             for r in docs.collect() if r.doc_id is not None}
    learned = Counter(w for r in docs.collect() if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 != 1
                      for w in words[r.doc_id])
    total = sum(learned.values())
    for row in rows:
        if row.doc_id is not None:
            own = words[row.doc_id]
            assert (row.n_tokens, row.n_known) == (len(own), sum(w in learned for w in own))
            extra = row.train_tokens - total  # a row without doc_id may be learned from as well
            assert 0 <= extra <= 3
            if not extra:
                assert row.base_score == pytest.approx(sum(
                    math.log10((learned[w] + 0.5) / (total + 0.5 * (len(learned) + 1))) for w in own))
    assert len(rows) == docs.count()
    assert all(np.isfinite(r.score) and np.isfinite(r.base_score) and r.score < 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (18, 19, 20)} == {1}


def test_quality_learns_from_labels(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40) if i % 2 else sentence(rng, 40).upper().replace(" ", "!! "), "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (998, None, "x"), (999, "", "x")], "doc_id long, text string, _note string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(999, None)], "doc_id long, quality int")
    scored = {r.doc_id: r._score for r in quality_scores(docs, train(docs, labels), ["doc_id"]).collect()}
    assert all((scored[i] >= 0.3) == bool(i % 2) for i in range(300))
    assert 0 <= scored[998] == scored[999] <= 1


def test_byte_network_matches_a_loop_over_all_windows():
    rng = np.random.default_rng(6)
    network = ByteNetwork.fresh()
    network.floor[:] = rng.normal(size=len(network.floor))
    texts = ["", "a", "é" * 300, "".join(map(chr, rng.integers(32, 127, 700))), "x" * 256]
    found = network.scores(pa.array([*texts, None]))
    for text, score in zip([*texts, ""], found, strict=True):
        data = text.encode()
        peaks = []
        for at in range(0, max(len(data), 1), CHUNK):
            places = [[*data[at + k:at + k + WIDTH], *[0] * WIDTH][:WIDTH] for k in range(CHUNK)]
            peaks.append(np.max([sum(network.filters[j, b] for j, b in enumerate(p)) for p in places], axis=0))
        active = np.maximum(np.array(peaks) + network.floor, 0)
        total = np.concatenate([active.mean(0), active.max(0)]) @ network.weights + network.bias[0]
        assert score == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)


def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 8))
    x[60:] = x[:60] + rng.normal(size=(60, 8)) * 0.1
    x[7] = x[8]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None]), (904, [])]
    return x, spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd],
                                    "vec_id long, embedding array<double>")


def test_embedding_groups_match_all_pairs(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in projection_groups(table).collect()}
    assert [found[i].n_links for i in range(120)] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903, 904))


@pytest.mark.parametrize("sizes", [{}, {"WINDOW": 64, "RUN_ROWS": 1000, "PARTITION_ROWS": 9000}])
def test_isolated_pairs_of_vectors_with_a_common_direction(spark, monkeypatch, sizes):
    """Found with the sizes as they are and with small windows, which take more passes."""
    for name, size in sizes.items():
        monkeypatch.setattr(f"transitlake.llm.projection_dedup.{name}", size)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5000, 64)) / 8 + np.eye(64)[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(1000, 64))
    aside -= (aside * x[:1000]).sum(1, keepdims=True) * x[:1000]
    x[1000:2000] = 0.905 * x[:1000] + (1 - 0.905**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in projection_groups(table).collect()}
    assert sum(found[i] == found[i + 1000] for i in range(1000)) >= 995


def test_top_k_matches_brute_force(spark):
    x, table = vectors(spark)
    table = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    found = top_k(table, table.where("vec_id IN (0, 7, 900)"), k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * x).astype(int)
    expected = []
    for query in (0, 7):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:5]
        expected += [(query, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_token_counts_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr("transitlake.llm.token_counts.BLOCK_BYTES", 8)
    np.array([5, 9, 5, 5, 5, 5, 5, 5, 5, 9, 9, 5], "<u2").tofile(f"{scratch}/a.bin")
    np.array([], "<u2").tofile(f"{scratch}/b.bin")
    found = document_token_counts(spark, f"file://{scratch}/*.bin", end_id=9).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, 1), (1, 2, 7), (2, 10, 0), (3, 11, 1)]


def test_token_counts_match_a_plain_scan(spark, scratch, monkeypatch):
    monkeypatch.setattr("transitlake.llm.token_counts.BLOCK_BYTES", 64)
    rng, expected = np.random.default_rng(7), set()
    for name, size, ends in (("a b", 1000, 9), ("c%20d", 333, 2), ("e", 90, 50), ("none", 0, 9)):
        ids = rng.integers(0, ends, size).astype("<u2")
        ids.tofile(f"{scratch}/{name}.bin")
        cuts = [-1, *np.flatnonzero(ids == 1).tolist(), size]
        documents = [(a + 1, b - a - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
        documents = documents[:-1] if documents[-1][1] == 0 else documents
        expected |= {(f"{name}.bin", i, start, n) for i, (start, n) in enumerate(documents)}
    found = document_token_counts(spark, f"{scratch}/*.bin", end_id=1).collect()
    assert {(r.file.rpartition("/")[2], r.document, r.start, r.n_tokens) for r in found} == expected
    with open(f"{scratch}/e.bin", "ab") as more:
        more.write(b"x")
    with pytest.raises(Exception, match="ends within a token id"):
        document_token_counts(spark, f"{scratch}/*.bin", end_id=1).collect()


def test_visible_text(spark):
    page = ("<title>t</title><p>One <b>two</b>three<p hidden>no<ul><li>a<li>b</ul><table><tr><td>fig<td>1<tr><td>plum"
            "<td>22</table><script>x='</p>'</script>A &amp; B")
    assert visible_text(page) == "One twothree\n\n- a\n- b\n\nfig   1\nplum  22\n\nA & B"
    assert visible_text("<div>" * 20_000 + "deep").strip() == "deep"
    rows = spark.createDataFrame([(1, None, "old"), (2, "", "old")], "page_id long, html string, text string")
    assert [r.text for r in page_texts(rows).collect()] == ["", ""]


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>t</title><p>Hello", "Hello"),
    ("<head><meta charset=utf-8>\n<style>p {}</style>Hello <b>you</b>", "Hello you"),
    ("<head><noscript><img src=x>no</noscript><title>t</title></head><body>Hello", "Hello"),
    ('<a title="A hidden gem">text</a>', "text"),
    ("<a title='set style=display:none here'>text</a>", "text"),
    ("a<i class=x HIDDEN>b</i><i hidden=''>c</i><i style='color: red; Display : none'>d</i><i style=visibility:hidden>e</i>", "a"),
])
def test_only_hidden_text_is_left_out(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<p><a title=it's>Hello</a> world</p><p>don't</p><p>end</p>", "Hello world\n\ndon't\n\nend"),
    ("<p class='x > y' id = \"a>b\">one</p>two", "one\n\ntwo"),
    ("<p title='all > this > is='>one</p>two", "one\n\ntwo"),
    ("<p title=\"never closed>one</p>two", "one\n\ntwo"),
    ("1 < 2 <b>and</b> a<b", "1 < 2 and a<b"),
    ("<!-- <p>no</p> -->yes<!DOCTYPE x><?php 1 ?></ >!", "yes!"),
    ("<script>if (a</b) '</p>'</script >shown", "shown"),
])
def test_stray_quotes_and_signs_hide_no_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<a x='", "<a x=\"'", "</a", "<!", "<script>a</script", "<!-- x", "<p a='>", "a<b =\"x>"])
def test_long_broken_pages_take_time_in_proportion(piece):
    def seconds(times):
        begin = time.process_time()
        visible_text(piece * times)
        return time.process_time() - begin

    assert seconds(80_000) < 8 * seconds(20_000) + 0.5


@pytest.mark.parametrize("stage", ["quality", "near-duplicates", "personal data", "mixing"])
def test_stages_return_extra_columns_of_any_name(spark, stage):
    """Columns named like working columns, and one with a dot, come back unchanged."""
    extra = ["_doc", "_text", "_score", "_row", "_base", "_spans", "_fields", "_copy", "_copies", "copies", "hash", "size",
             "kept", "rows", "mix", "place", "a.b"]
    rows = [(i, f"{sentence(random.Random(i), 30)} user{i}@mail.example.com", "s", *range(len(extra))) for i in range(9)]
    docs = spark.createDataFrame([*rows, (None, None, None, *range(len(extra)))],
                                 "doc_id int, text string, source string, " + ", ".join(f"`{c}` int" for c in extra))
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    run = {"quality": lambda: good_documents(docs, labels), "near-duplicates": lambda: drop_near_duplicates(docs),
           "personal data": lambda: without_personal_data(docs), "mixing": lambda: mixed_documents(docs)}
    found = run[stage]()
    assert found.dtypes == docs.dtypes
    found = found.collect()
    assert found and all(tuple(r)[3:] == tuple(range(len(extra))) for r in found)
    if stage in ("near-duplicates", "personal data"):
        assert len(found) == 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC)
    assert minhash_groups(none).count() == 0
    assert mix_sources(none).count() == 0
    assert find_personal_data(none, ["doc_id"]).count() == 0
    assert pack_documents(none, tokenizer_file()).count() == 0
    assert document_likelihood(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (good_documents(none, labels), drop_near_duplicates(none), without_personal_data(none), mixed_documents(none)):
        assert (found.columns, found.count()) == (none.columns, 0)
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0
    assert projection_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
