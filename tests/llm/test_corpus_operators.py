"""Corpus operators against the tokenizers' own libraries and brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from ledgerlake.llm import (
    byte_bpe, exact_dedup, html_text, language_id, near_dedup, packing, personal_data, size_shards, token_counts, token_pieces,
    vector_links)
from ledgerlake.llm.queries import tokenizer_file

# Invented texts: odd white space, several scripts, runs without spaces, marks that look like special tokens.
ODD_TEXTS = ["It's one  small\n\ntest, isn't it? 12 3.5", None, "", " ", "é ñ ß 漢字 😀 ́x", "a" * 3000, "ab " * 2000, "<s> </s> <|endoftext|>",
             "tabs\tand\x85other\xa0spaces \x1c end ", "▁word ▁x  y", "It's one  small\n\ntest, isn't it? 12 3.5"]


@pytest.fixture(scope="module")
def docs(spark):
    """One row per odd text, with columns named like those the operators make."""
    rows = [(i, text, "x", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, size int")


def test_token_counts_equal_those_of_whole_texts(docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model, fragment_chars=50).collect()}
    assert got == {i: (len((t or "").encode()), len(whole.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}


def test_bpe_ids_equal_the_reference_library_and_decode_to_the_text(docs):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode_texts(docs, ranks)
    got = {r.doc_id: (r.ids, r.decoded) for r in byte_bpe.decode_ids(encoded.withColumn("kept", encoded.ids), ranks, "kept", chunk=3).collect()}
    assert got == {i: (plain.encode_ordinary(t or ""), t or "") for i, t in enumerate(ODD_TEXTS)}


def test_transducer_agrees_with_merging_on_random_bytes():
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer = byte_bpe.Transducer(ranks, max_states=500, window=7)  # so that tokens are emitted before the end
    rng = np.random.default_rng(0)
    for letters in ("ab", "thein ", "aeiou .,\n", "éñ漢x"):
        for _ in range(100):
            text = "".join(rng.choice(list(letters), 40))
            assert list(transducer.encode(text.encode())) == whole.encode_ordinary(text)


def test_language_of_held_out_texts(spark):
    words = {"aa": "kato mira sulen tavo", "bb": "grimp zwolt frenk brusk", "cc": "оно така лепо море"}  # invented languages
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(list(words) * 20)]
    table = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !?", "bb"), (92, "kato mira", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(table.filter("doc_id < 30"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(table, profiles).collect()}
    assert [got[i][0] for i, _, _ in rows] == [lang for _, _, lang in rows]
    assert got[90] == got[91] == ("und", 0.0) and got[92][0] == "aa" and 0 < got[92][1] <= 1
    assert language_id.learn_profiles(table.limit(0)) == {}
    assert {r.lang_pred for r in language_id.identify_language(table, {}).collect()} == {"und"}


def test_exact_copies_in_and_beyond_the_history(spark):
    texts = ["a b", "a  b", "c", None, "", "a\n\tb", "c ", "d", "c", "d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {i: (ids[0], len(ids), hashlib.sha256(text.encode()).digest()) for text, ids in same.items() for i in ids}
    for share in (0.0, 0.5, 1.0):
        got = {r.doc_id: (r.keep_id, r.group_size, bytes(r.digest)) for r in exact_dedup.exact_duplicates(table, share, block_digests=2).collect()}
        assert got == want
    assert exact_dedup.exact_duplicates(table.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    texts: list[str | None] = [None, "", "one two", "One  two", "three"]
    for _ in range(12):
        base = [f"w{n}" for n in rng.integers(0, 400, 80)]
        for edits in (0, 0, 1, 2, 3, 5):
            words = list(base)
            for at in rng.integers(0, 80, edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in split]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(table).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_copies_unlike_the_centres_of_their_buckets(spark, monkeypatch):
    # All sets share one bucket, whose smallest and largest id are unlike the near-copies between them.
    monkeypatch.setattr(near_dedup, "band_keys", lambda shingles: np.array([1]))
    copies = {group: " ".join(f"{group}{n}" for n in range(60)) for group in "bcd"}
    texts = [" ".join(f"a{n}" for n in range(60)), *(copies[g] + end for end in ("", " more", " most") for g in "bcd"), " ".join(f"e{n}" for n in range(60))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    assert got == {0: 0, 10: 10} | {i: (i - 1) % 3 + 1 for i in range(1, 10)}


def test_full_buckets_are_compared_in_tiles(spark):
    sets = spark.createDataFrame([(i, 8, bytearray(near_dedup.range_counts(np.arange(8, dtype=np.uint64) + np.uint64((i % 2) << 60)))) for i in range(9)],
                                 "rep long, n_shingles long, counts binary")
    shared = sets.selectExpr("1L as bucket", "rep")
    groups = spark.createDataFrame([(0, 0), (2, 0)], "id long, component_id long")
    want = {(a, b) for a, b in itertools.combinations(range(9), 2) if (b - a) % 2 == 0} - {(0, 2)}
    for tile in (2, 100):
        got = near_dedup.pairs_between_groups(shared, sets, groups, 75, tile).collect()
        assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    vectors = [(c + rng.normal(size=16) * 0.25).tolist() for c in centres for _ in range(12)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [1.0] * 3, [None] + [1.0] * 15]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + odd)] + [(500, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.arange(96)[:, None] % 2 == np.arange(96) % 2) & ~np.eye(96, dtype=bool)
    group = list(range(96))
    for a, b in zip(*np.nonzero(linked)):
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    assert got == {i: (int(linked[i].sum()), group[i]) for i in range(96)} | {i: (0, i) for i in (96, 97, 98, 99, 100, 500)}


def test_pieces_are_packed_whole_and_without_gaps(docs):
    from tokenizers import Tokenizer

    spec = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec.decode())
    pieces = token_pieces.token_pieces(docs, spec, length=64)
    rows = packing.pack_pieces(pieces, capacity=64, region_items=8).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p[2] == 64 for p in own[1:])
    for _, members in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for row in members:
            assert row.offset == at
            at += row.length
        assert at <= 64
    assert packing.pack_pieces(pieces.limit(0), capacity=64).count() == 0


def test_pieces_that_leave_gaps_stay_in_small_regions(spark, monkeypatch):
    dealt, pack_regions = [], packing.pack_regions

    def watched(items, regions, *rest):
        dealt.append(items.count() / regions)
        return pack_regions(items, regions, *rest)

    monkeypatch.setattr(packing, "pack_regions", watched)
    rows = packing.pack_pieces(spark.range(60).selectExpr("id", "70L as length"), capacity=100, region_items=8).collect()
    assert max(dealt) <= 8 and len({r.sequence_id for r in rows}) == 60 == len(rows)


def test_crossover_keeps_packings_valid():
    rng = np.random.default_rng(4)
    sizes = rng.integers(0, 100, 300)
    parents = [packing.pack_all(rng.permutation(300), sizes, 100) for _ in range(2)]
    child = packing.cross(*parents, sizes, 100, rng)
    assert np.bincount(child, sizes).max() <= 100 and set(child) == set(range(child.max() + 1))
    assert packing.least_bins(sizes, 100) <= packing.evolve(sizes, 100, parents, 1).max() + 1 <= min(p.max() for p in parents) + 1


def test_shards_have_near_equal_bytes(spark):
    from pyspark.sql import functions as F

    rows = [(i, None if i == 7 else "x" * (i * 37 % 90), None if i % 5 == 0 else "ab"[i % 2]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = size_shards.shard_by_size(table, {"lang": F.crc32("lang"), "size": F.length("text")}, shards=5).collect()
    sizes = [sum(r["size"] for r in got if r.shard == shard) for shard in range(5)]
    assert len(got) == 400 and sum(sizes) == sum(len(t or "") + 1 for _, t, _ in rows) and max(sizes) - min(sizes) <= 3 * 90
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(5))
    assert size_shards.shard_by_size(table.limit(0), {"size": F.length("text")}, target_bytes=10).count() == 0


def test_personal_data_is_found_and_replaced(spark):
    # Invented addresses and numbers.
    texts = ["mail a.b@c.org.x@y.de or +1 (555) 010-9999 ñ 10.0.0.256 10.0.0.25", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", None, "plain words",
             *(f"{w} Zanderquist wrote zq@home.example today {w}" for w in ("alpha", "bravo", "gamma", "delta")),
             *(f"{w} wrote {w}@home.example today" for w in ("omega", "sigma", "kappa", "theta"))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(table)
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert got[0] == [("email", "a.b@c.org.x"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-9999")]
    assert got[1] == [("card", "4111 1111 1111 1111")] and got[2] == got[3] == []
    assert got[4] == [("email", "zq@home.example"), ("term", "zanderquist")]  # common words beside it stay
    clean = {r.doc_id: r.clean for r in table.join(found, "doc_id").select(
        "doc_id", personal_data.redact(table["text"], found["spans"]).alias("clean")).collect()}
    assert clean[0] == "mail [EMAIL]@y.de or [PHONE] ñ 10.0.0.256 [IP]" and clean[2] is None and clean[3] == "plain words"
    assert clean[4] == "alpha [TERM] wrote [EMAIL] today alpha"


def test_revealing_words_are_marked_in_the_whole_text(spark):
    # An invented person; the name stands beside the address and far from it.
    texts = [f"{w} Zanderquist wrote zq@home.example, 10.0.0.1 {'and so on ' * 20}signed ZANDERQUIST ñ Zanderquists"
             for w in ("alpha", "bravo", "gamma", "delta")] + [f"{w} wrote and signed so on" for w in ("omega", "sigma", "kappa", "theta")]
    texts.append("someone else wrote zq@home.example")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(table).filter("doc_id < 4").collect():
        places = [(s.start, s.end) for s in row.spans if s.value == "zanderquist"]
        assert places == [m.span() for m in re.finditer(r"(?i)zanderquist\b", texts[row.doc_id])] and len(places) == 2
    assert [s.kind for s in personal_data.find_personal_data(table).filter("doc_id = 8").first().spans] == ["email"]


def test_revealing_words_far_from_the_value_are_weighed(spark):
    # Invented persons and filler; the names stand only far from the addresses, the second one in copies of one text.
    filler = [" ".join(f"{a}{b}{c}a" for b in "klmnprst" for c in "aeiou") for a in ("ba", "de", "fi", "go")]
    texts = [f"Zanderquist {f} zq@home.example" for f in filler] + [f"Quillhaven {filler[0]} qh@home.example"] * 4 + filler * 3
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert [got[i] for i in range(4)] == [["zq@home.example", "zanderquist"]] * 4
    assert [got[i] for i in range(4, 8)] == [["qh@home.example"]] * 4 and not any(got[i] for i in range(8, 20))


def test_main_text_follows_the_paths_of_the_host(spark):
    # Invented pages; on the third, a reader comment is longer than the article.
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='post-{n}'><h1>Head {n}</h1><p>Body &amp; <b>bo</b>ld{more}"
            "<p>second</div><div class=thread><p>{other}</p></div><div class='cookie-notice'>We use cookies</div><footer>end</footer>")
    rows = [(n, "http://a.example/x", page.format(n=n, more=" text" * 30, other="me too")) for n in range(3)]
    rows += [(3, "http://a.example/y", page.format(n=3, more="", other="very long reply " * 9)), (4, None, None), (5, "http://b.example", "just text")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[0] == "Head 0 Body & bold" + " text" * 30 + " second" and got[3] == "Head 3 Body & bold second"
    assert got[4] == "" and got[5] == "just text"


def test_wrappers_of_the_whole_page_are_no_boilerplate():
    # Invented pages.
    body = "<div class=sidebar><p>Links</div><div class=text><h1>Head</h1><p>The body of the page</div><div class=comments><p>{}</div>"
    for start, end in (("<form id=aspnetForm>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='content-sidebar-wrap'><form>", "</form></div>")):
        assert html_text.extract(start + body.format("Nice") + end, None) == "Head The body of the page"
    assert html_text.extract("<aside><main><p>Text</main><p>More</aside>", None) == "Text"
    assert html_text.extract(body.format("A long reply " * 9), None) == "Head The body of the page"
    assert html_text.extract("<form><div>Only plain text<br>in lines</div></form>", None) == "Only plain text in lines"


def test_pipeline_stages_keep_clean_documents(spark):
    import corpus_pipeline

    rng = np.random.default_rng(6)
    clean = [" ".join(rng.choice(["river", "stone", "cloud", "tree", "house", "light", "wind"], 60)) for _ in range(20)]
    texts = [*clean, clean[0], clean[1] + " more", "1 2 3", None]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == list(range(20))


def test_pipeline_stages_tell_rows_with_null_and_repeated_ids_apart(spark):
    import corpus_pipeline

    rng = np.random.default_rng(8)
    words = ["river", "stone", "cloud", "tree", "house", "light", "wind"]
    one, two, three, four = (" ".join(rng.choice(words, 60)) for _ in range(4))
    mail = " made.up@home.example"  # an invented address
    rows = [(None, one + mail), (None, one + mail), (1, two + mail), (1, two + mail), (2, three), (2, four), (3, four), (None, three)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars int")
    cleaned = corpus_pipeline.without_personal_data(spark, docs, "")
    assert cleaned.count() == 8 and cleaned.filter("text like '%made.up%'").count() == 0
    want = sorted([(-1, one + mail), (1, two + mail), (2, three), (2, four)])
    for stage in (corpus_pipeline.one_of_each_text, corpus_pipeline.one_of_each_group):
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in stage(spark, docs, "").collect()) == want


def test_pipeline_stores_row_numbers_once(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(None, "river and stone"), (None, "river and stone")], "doc_id long, text string")
    rows = corpus_pipeline.numbered(docs)
    assert corpus_pipeline.numbered(rows) is rows and rows.select(corpus_pipeline.ROW).distinct().count() == 2
    assert corpus_pipeline.ROW in corpus_pipeline.one_of_each_text(spark, rows, "").columns


def test_documents_without_language_labels_stay(spark):
    import corpus_pipeline

    texts = ["river and stone", "оно", "1 2 3", None, ""]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_packed_documents_have_their_token_ids(spark):
    import corpus_pipeline

    texts = ["river and stone", "x" * 3000 + " clouds" * 1500, None, "river and stone"]
    docs = spark.createDataFrame([(i, text) for i, text in zip([1, 2, None, None], texts)], "doc_id long, text string")
    rows = corpus_pipeline.packed(spark, docs, "").orderBy("sequence_id", "offset").collect()
    encoding = token_pieces.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    assert all(len(r.ids) == 4 * r.length for r in rows)
    pieces = sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.ids) for r in rows)
    whole = {i: b"".join(ids for doc, _, ids in pieces if doc == i) for i in (1, 2)}
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in whole.items()} == {
        i: encoding.encode_ordinary(text) + [2] for i, text in ((1, texts[0]), (2, texts[1]))}
    assert sorted(r.length for r in rows if r.doc_id is None) == [1, 1 + len(encoding.encode_ordinary(texts[0]))]
