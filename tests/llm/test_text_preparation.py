"""Each operator against a plain Python version, on small texts made up for these tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import (language, line_chunks, mixing, packing, personal_data, pivot_index, simhash, sketches,
                            substrings, toxicity)

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, row int, found string"


def words(n, seed, length=5):
    rng = np.random.default_rng(seed)
    return [" ".join("".join(rng.choice(list("abcdeé"), length)) for _ in range(n))][0]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, ties, a repeated row, an empty and a very long text; columns that clash with inner names."""
    base, other = words(60, 1), words(60, 2)
    texts = [base, base, base.replace("a", "A"), base.replace(" ", "  ", 3) + " tail", other + " " + base, words(40, 3) + "\n" + other, "", None,
             "one", "x" * 100_000, words(20_000, 4), "\n".join(words(6, i) for i in range(20)), "a\n" + "\n".join(words(6, i) for i in range(20))]
    rows = [(i * 3 + 1, text, ["en", "de", None][i % 3], ["a", "b", None][i % 3], None, "s", 1, "f") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None, None, None, None)], COLUMNS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_words_match_a_plain_search(docs):
    rows = [(row.doc_id if row.doc_id is not None else 2**63, re.findall(WORD, row.text or "")) for row in docs.collect()]
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - 12):
            key = tuple(text[i:i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - 12):
            if first[tuple(text[i:i + 13])] < doc_id:
                gone[i:i + 13] = [True] * 13
        expected.append((doc_id, " ".join(w for w, g in zip(text, gone, strict=True) if not g), len(text), sum(gone)))
    got = [(2**63 if r.doc_id is None else r.doc_id, r.text, r.n_words, r.n_removed) for r in substrings.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def plain_simhash(text):
    found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicates_match_all_pairs(spark, docs):
    rng = np.random.default_rng(0)
    prints = {row.doc_id: plain_simhash(row.text) for row in docs.where("doc_id is not null").collect()}
    got = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in got} == prints

    # Chains of fingerprints one to four bits apart.
    made = [int(x) for x in rng.integers(0, 2**63, 20)]
    for i in range(150):
        made.append(made[rng.integers(len(made))] ^ sum(1 << int(b) for b in rng.choice(64, i % 4 + 1, replace=False)))
    made = sorted(set(made))
    root = {x: x for x in made}
    for _ in made:
        for a in made:
            root[a] = min(root[b] for b in made if (a ^ b).bit_count() <= 3)
    signed = [x - 2**64 if x >= 2**63 else x for x in made]
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    near = {r.node: r.root for r in simhash.connected_components(simhash.links_within_two(prints)).collect()}
    rooted = spark.createDataFrame([(x, near.get(x, x)) for x in signed], "fingerprint long, root long")
    links = [(r.a, r.b) for r in simhash.links_of_three(rooted).collect()] + list(near.items())
    groups = {x: {x} for x in signed}
    for a, b in links:
        merged = groups[a] | groups[b]
        for x in merged:
            groups[x] = merged
    expected = {}
    for x in made:
        expected.setdefault(root[x], set()).add(x)
    assert {frozenset(y % 2**64 for y in group) for group in groups.values()} == {frozenset(g) for g in expected.values()}


def test_one_of_near_duplicates_stays(docs):
    kept = [row.doc_id for row in simhash.drop_near_duplicates(docs).collect()]
    assert {1, None} <= set(kept) and 4 not in kept and 7 not in kept and len(kept) == len(set(kept))


def test_pieces_are_the_tokenizers_ids_and_sequences_gapless(docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    short = docs.where("doc_id != 28")
    packed = packing.pack(packing.token_pieces(short, with_ids=True)).collect()
    for row in short.dropDuplicates(["doc_id"]).collect():
        pieces = {p.piece: p for p in packed if p.doc_id == row.doc_id}
        ids = [i for k in sorted(pieces) for i in pieces[k].ids]
        assert ids == [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert all(pieces[k].length == 1024 for k in pieces if k)
    sequences = {}
    for p in packed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_long_whitespace_has_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoding = Tokenizer.from_file(path), packing.load_tokenizer(path)
    space = " " * 150_000
    for text in (space, f"a{space}b", f"a\n{space}", f"{space}\nb", f"a {space}\u2003{space}. b{space}", f"one{space}<s>"):
        assert packing.encode(encoding, text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(packing.encode(encoding, f"x{space * 14}y")) > 2


def test_few_sequences_are_made(spark):
    rng = np.random.default_rng(0)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 1024)
    packed = packing.pack(spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long"))
    assert packed.select("sequence_id").distinct().count() <= 1.002 * np.ceil(lengths.sum() / 1024)


def test_the_pipeline_packs_token_ids(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id < 10"), "").collect()
    assert packed and all(len(p.ids) == p.length and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in packed)


def test_token_ids_wait_while_places_are_found(spark, capsys):
    # made-up texts; the same document may come several times
    twice = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (2, "four")], "doc_id long, text string")
    packed = packing.pack_documents(twice, with_ids=True)
    packed.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line or " Sort " in line]
    assert steps and not any("ids#" in line for line in steps)
    rows = sorted(packed.collect(), key=lambda row: row.offset)
    assert len({row.sequence_id for row in rows}) == 1 and sorted(row.doc_id for row in rows) == [1, 1, 2]
    assert [row.offset for row in rows] == [0, rows[0].length, rows[0].length + rows[1].length]


def test_open_sequences_stay_few_and_the_fullest_closes():
    places = packing.OpenSequences(10, 2)
    assert [places.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]
    assert places.count == 2


def test_targets_share_by_weight_up_to_the_most():
    assert mixing.shared_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    assert mixing.shared_targets({}) == {}


def test_mix_reaches_overlapping_constraints(spark):
    rows = [([s, lang], n) for s, lang, n in (("a", "x", 10), ("a", "y", 30), ("b", "x", 20), ("b", "y", 40))]
    cells = spark.createDataFrame(rows, "constraints array<string>, size long")
    m = mixing.balance(cells, {"a": 40.0, "b": 60.0, "x": 45.0}, most=5)
    rate = {tuple(names): np.exp(sum(m.get(n, 0) for n in names)) for names, _ in rows}
    taken = {name: sum(rate[tuple(names)] * n for names, n in rows if name in names) for name in m}
    assert taken == {"a": pytest.approx(40), "b": pytest.approx(60), "x": pytest.approx(45)}


@pytest.mark.parametrize(("most", "targets"), [(2, {"a": 180.0, "b": 199.9, "c": 200.0, "d": 30.0}), (1, {"a": 50.0, "b": 99.0})])
def test_mix_reaches_targets_just_below_the_cap(spark, most, targets):
    cells = spark.createDataFrame([([name], 100) for name in targets], "constraints array<string>, size long")
    rates = {name: min(np.exp(m), most) for name, m in mixing.balance(cells, targets, most).items()}
    assert {name: 100 * rate for name, rate in rates.items()} == pytest.approx(targets)


def test_mixed_documents_are_those_of_the_report(docs):
    report = mixing.mixing_report(docs).collect()
    assert len(report) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in report)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(re.findall(WORD, r.text or "")) for r in mixed.collect()) == sum(r.taken for r in report)


def test_repeated_chunks_go_and_the_first_stays(docs):
    got = {row.doc_id: row.text for row in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got[34] == "\n".join(words(6, i) for i in range(20)) and got[37] == "a"
    assert got[22] is None and got[19] == "" and got[4] == words(60, 1)  # single lines stay


def test_every_repeated_passage_goes_however_short(spark):
    rng = np.random.default_rng(0)
    texts = ["own 1\nshared a\nshared b\nown 2", "own 3\nshared a\nshared b\nown 4", "own 5\n\nshared a\n\nown 6", "own 7\n\nshared a\n\nown 8",
             *("\n".join(rng.choice(["", " ", *map(str, range(12))], rng.integers(1, 30))) for _ in range(60))]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in zip(filled, filled[1:], strict=False):
            pair = tuple(lines[start:end + 1])
            gone |= {*range(start, end + 1)} if pair in seen else set()
            seen.add(pair)
        expected[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    assert expected[1] == "own 3\nown 4" and expected[3] == texts[3]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(table).collect()} == expected


def test_moved_passages_are_cut_alike(spark):
    shared = [f"shared line {i}" for i in range(40)]
    texts = ["\n".join(shared), "\n".join([*(f"own {i}" for i in range(7)), *shared, "own end"])]
    table = spark.createDataFrame([(1, texts[0]), (1, texts[1])], "doc_id long, text string")
    found = line_chunks.repeated_chunks(line_chunks._named(table)).where("cut").collect()
    assert sum(row["at"].end - row["at"].start + 1 for row in found) > 20
    assert {row["at"].start - row["first"].start for row in found} <= {7, -7}
    left = sorted(len(row.text.split("\n")) if row.text else 0 for row in line_chunks.drop_repeated_chunks(table).collect())
    assert left in ([8, 40], [0, 48])  # texts that share a doc_id are told apart by their content


def test_formats_match_python_and_trusted_words_announce_more(spark):
    # Made-up identifiers.
    texts = ["a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1", "é😀 4111 1111 1111 1111 +1 (803) 555-5351.", "1" * 3000, None, "",
             *(f"my number +4930123456{i} thanks" for i in range(8)), "and my number AB-12345-X thanks", "the room 123456 is free"]
    rows = {r.doc_id: r for r in personal_data.report_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].spans == "email:0:5,email:5:11,ip:16:23,ip:24:31" and rows[1].spans == "card:3:22,phone:23:40"
    assert rows[3].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].spans == ""
    assert rows[13].spans == "found:14:24" and rows[14].spans == ""


def test_identifiers_of_every_format_make_their_words_trusted(spark):
    # Made-up identifiers; the card numbers are well-known ones for testing.
    cards = ["4111 1111 1111 1111", "4012 8888 8888 1881", "5555 5555 5555 4444", "5105 1051 0510 5100", "6011 1111 1111 1117", "6011 0009 9013 9424"]
    texts = [*(f"please mail member {name}@example.org now" for name in "abcdef"), *(f"on my mobile (+1 (803) 555-535{i}) please" for i in range(6)),
             *(f"from 2024 visa {card} today" for card in cards), "please mail member QX-4471-B now", "on my mobile 0803/5553 please", "from 2024 visa 99-1234-X today",
             "and +1 (803) AB-1234 too"]
    found = personal_data.report_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.spans for r in found.where("doc_id >= 18").collect()} == {18: "found:19:28", 19: "found:13:22", 20: "found:15:24", 21: ""}


def test_names_of_keys_find_other_secrets_and_those_find_more_names(spark):
    # Made-up secrets: keys seed "token =", what else stands there makes "pin:" trusted, and that finds one more.
    rng = np.random.default_rng(0)
    keys = ["".join(rng.choice([*"0123456789abcdef"], 40)) for _ in range(40)]
    others = [f"Xy{i:02}-QRST-{i:04}-zz" for i in range(12)]
    texts = [*(f'see token = "{value}" here' for value in [*keys, *others]), *(f"the pin:{value}" for value in [*others, "last-1234-one"]),
             "no ratio: 12345678901234 at all", "commit " + keys[0]]
    found = {r.doc_id: r.spans for r in personal_data.report_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(found[i] == f"found:13:{13 + len(value)}" for i, value in enumerate([*keys, *others]))
    assert found[64] == "found:8:21" and "found" not in found[65] + found[66]


def plain_spans(text):
    """Spans by format as Python finds them."""
    spans = []
    for rank, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if {"email": True, "ip": all(int(part or 0) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((match.start(), rank, match.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_spans_by_format_are_pythons(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    found = personal_data.report_personal_data(table.select("doc_id", "text", F.lit("clash").alias("seen"))).collect()
    assert {r.doc_id: r.base_sha256 for r in found} == {i: hashlib.sha256(plain_spans(text).encode()).hexdigest() for i, text in texts.items()}


def test_fingerprints_follow_edits(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").collect()), reverse=True)
    got = {r.doc_id: r for r in sketches.fingerprint_documents(docs.where("doc_id is not null")).collect()}
    for (doc_id, text), (_, after) in list(zip(rows, [*rows[1:], rows[0]], strict=True))[:-2]:
        cut = len(text) // 3
        assert got[doc_id].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert got[1].fingerprint == got[4].fingerprint
    assert got[31].near_edited == pytest.approx(2 / 3, abs=0.05)  # the new last third is one very long word
    part, whole = sketches.sketch([words(20_000, 4)[:30_000], words(20_000, 4)])
    assert sketches.containment(part, whole) > 0.99 > sketches.likeness(part, whole)


def test_languages_of_held_out_texts(spark, docs):
    rng = np.random.default_rng(0)
    letters = {"x": "abcde", "y": "vwxyzé"}
    rows = [(i, " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(30)), lang) for i in range(300) for lang in ["xy"[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_languages(table).where("held_out").collect()
    assert np.mean([r.lang_pred == "xy"[r.doc_id % 2] for r in found]) > 0.95
    assert {r.doc_id for r in language.identify(docs, None).where("lang_pred = 'und'").collect()} == {r.doc_id for r in docs.collect()}
    assert {19, 22}.isdisjoint(r.doc_id for r in language.label_languages(docs).collect())
    # A wrong label gives way to what the network reads; a text without one gets it.
    mended = table.withColumn("lang", F.expr("case when doc_id = 4 then 'y' when doc_id != 7 then lang end")).withColumn("carried", F.lit(1))
    labelled = language.label_languages(mended)
    assert labelled.columns == mended.columns and {r.doc_id: r.lang for r in labelled.where("doc_id in (4, 7)").collect()} == {4: "x", 7: "y"}


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Made-up sentences: abuse names one group far more often than neutral texts do.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        toxic, text = i % 3 == 0, words(12, i)
        if rng.random() < (0.8 if toxic else 0.1):
            text += " muslim"
        rows.append((i, text + (" horrid" if toxic else ""), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_documents(table, table.select("doc_id", "toxic")).collect()}
    assert np.mean([scored[i].predicted == toxic for i, _, toxic in rows if scored[i].held_out]) > 0.95
    model = toxicity.train_on(table, table.select("doc_id", "toxic"))
    probe = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour"), (3, None)], "doc_id long, text string")
    first, second, empty = (r.score for r in toxicity.score(probe, model).orderBy("doc_id").collect())
    assert abs(first - second) < 0.1 and first < 0.5 and empty < 0.5


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(0)
    made = rng.normal(size=(1500, 16)).astype(float)
    made[700:760] = made[3]
    rows = [*((i, v.tolist()) for i, v in enumerate(made)), (5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for row in pivot_index.search(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = np.cumsum(made * made[query], axis=1)[:, -1]
        scores[query] = -np.inf
        hits += len({*np.lexsort((np.arange(1500), -scores))[:20].tolist()} & {*got[query]})
    assert len(got) == 75 and all(len(found) == 20 for found in got.values()) and hits / 1500 > 0.9


def test_few_products_find_the_nearest_of_many_vectors(spark):
    rng = np.random.default_rng(1)
    made = rng.normal(size=(30, 24))[rng.integers(0, 30, 12_000)] + 0.7 * rng.normal(size=(12_000, 24))
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = {}
    for row in pivot_index.search(vectors, vectors.where("vec_id % 200 = 0")).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for query in range(0, 12_000, 200):
        scores = made @ made[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:20].tolist()} & found[query])
    assert len(found) == 60 and hits / 1200 > 0.9


def test_empty_tables_give_no_rows(spark, nothing):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (substrings.remove_repeats(nothing), simhash.near_duplicates(nothing), packing.pack_documents(nothing), mixing.mixing_report(nothing),
                   mixing.mixed_documents(nothing), line_chunks.drop_repeated_chunks(nothing), personal_data.report_personal_data(nothing),
                   sketches.fingerprint_documents(nothing), language.predict_languages(nothing), toxicity.score_documents(nothing, labels),
                   pivot_index.search(vectors, vectors)):
        assert result.count() == 0


def test_footrule_ranks_like_its_definition():
    rng = np.random.default_rng(5)
    orders = np.array([rng.permutation(40)[:12] for _ in range(50)])
    full = np.full((50, 40), 12)
    for row, order in zip(full, orders, strict=True):
        row[order] = range(12)
    less = pivot_index.footrules(orders[0], full.T.astype(np.int16)) - np.abs(full - full[0]).sum(axis=1)
    assert len(set(less.tolist())) == 1
