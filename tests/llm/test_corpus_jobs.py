"""The text jobs on small tables with odd rows, against plain Python."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from tributary.llm import jobs, language_model, packing, simhash, surrogates, toxicity
from tributary.llm.decontaminate import benchmark_hits
from tributary.llm.language_model import score_documents
from tributary.llm.language_model import train as train_language_model
from tributary.llm.lines import remove_repeated_lines
from tributary.llm.packing import pack_documents
from tributary.llm.quality import decision_list, features, learn_rules, with_statistics
from tributary.llm.simhash import near_duplicates
from tributary.llm.substrings import remove_repeated_words
from tributary.llm.surrogates import replace_personal_data
from tributary.llm.token_files import read_token_files, write_token_files
from tributary.llm.tokens import Encoder, tokenizer_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, row string, row_key string, starts int"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, repeated rows, nulls, and odd white space."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeéñ"), 3)) for _ in range(60)]
    lines = [" ".join(rng.choice(words, 9)) + "." for _ in range(40)]
    out = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)))) for i in range(40)]
    out += [(100 + i, out[i][1]) for i in range(6)] + [(200 + i, out[i][1].replace("a", "A", 1) + " tail") for i in range(6)]
    out += [(300, None), (301, ""), (302, " \n\t "), (303, "one"), (303, "one"), (303, "two words"), (None, out[3][1]), (None, None)]
    return out + [(304, "a b   c\u0085d\x1ce <|endoftext|> 's it's  \n\n x"), (305, "Very LONG " * 3000), (306, "ab\rcd\x0bef")]


@pytest.fixture(scope="module")
def docs(spark):
    # The other columns have names that the jobs use for their own.
    rows = [(i, t, "en", "x", "y", 7) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _same(got, expected) -> None:
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_ids_of_the_whole_text(name):
    definition = tokenizer_definition(name)
    encoder = Encoder(definition, memory=50)
    draw = random.Random(3)
    marks = ["a", "é", "e\u0301", "'s", "'", " ", "\n", "%", "_", "9", "²", "…", "-", "ы", "字", "İ", "<|endoftext|>"]
    mixed = ["".join(draw.choices(marks, k=30)) for _ in range(2000)]
    for text in [*(t for _, t in _texts()), *mixed]:
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected


def test_encoder_remembers_the_words_of_a_large_vocabulary():
    # Made-up words: a corpus in many languages has hundreds of thousands, and encoding one anew is slow.
    encoder = Encoder(tokenizer_definition("word_bpe_49k.json"))
    words = [" " + "".join(w) for w in itertools.islice(itertools.product("abcdefghij", repeat=6), 320_000)]
    for i in range(0, len(words), 1000):
        encoder.encode("".join(words[i : i + 1000]))
    encoded = encoder.known | encoder.older
    assert all(word in encoded for word in words[1:])


def test_token_files_round_trip(spark, docs, no_docs, scratch):
    definition = tokenizer_definition("word_bpe_49k.json")
    encoder = Encoder(definition)
    write_token_files(docs, f"{scratch}/some", definition, end_id=1, shards=4)
    got = sorted(read_token_files(spark, f"{scratch}/some").collect(), key=lambda r: r["start"])
    order = sorted(_texts(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    start = 0
    for row, (doc_id, text) in zip(got, order, strict=True):
        ids = [*encoder.encode(text).tolist(), 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    write_token_files(no_docs, f"{scratch}/none", definition, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_token_once(docs, no_docs):
    definition = tokenizer_definition("byte_bpe_50k.json")
    encoder = Encoder(definition)
    pieces = pack_documents(docs, definition, end_id=1, length=64).collect()
    found = collections.defaultdict(dict)
    for p in pieces:
        sequence = found[p["sequence_id"]]
        assert p["offset"] not in sequence
        sequence[p["offset"]] = len(p["ids"]) // 4
    for sequence in found.values():
        offsets = sorted(sequence)
        assert offsets[0] == 0 and sum(sequence.values()) <= 64
        assert all(a + sequence[a] == b for a, b in zip(offsets, offsets[1:], strict=False))
    _same(
        [(p["doc_id"], p["doc_tokens"], len(p["ids"]) // 4, zlib.crc32(p["ids"])) for p in pieces if p["doc_tokens"] * 4 == len(p["ids"])],
        [
            (i, len(ids), len(ids), zlib.crc32(ids.tobytes()))
            for i, t in _texts()
            for ids in [np.array([*encoder.encode(t).tolist(), 1], "<u4")]
            if any(p["doc_id"] == i and p["doc_tokens"] * 4 == len(p["ids"]) == 4 * len(ids) for p in pieces)
        ],
    )
    assert sum(len(p["ids"]) // 4 for p in pieces) == sum(len(encoder.encode(t)) + 1 for _, t in _texts())
    assert pack_documents(no_docs, definition, end_id=1).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(30):
        positions = np.append(0, np.cumsum(rng.integers(1, 30, 12))).tolist()
        penalties = rng.integers(0, 9, len(positions)).astype(float).tolist()
        cost = [0.0]
        for j in range(1, len(positions)):
            sizes = [(positions[j] - positions[i], i) for i in range(j) if positions[j] - positions[i] <= 64]
            cost.append(penalties[j] + min(cost[i] + (0 if n in (8, 16, 32) else 64 - n) for n, i in sizes))
        assert packing.best_cuts(positions, penalties, 64)[1] == pytest.approx(cost)


def test_benchmark_passages(spark, docs, no_docs, scratch):
    texts = _texts()
    source = texts[0][1].replace("\n", " ").upper()
    items = [(1, source), (12, source), (2, "one"), (3, None), (4, "..."), (None, texts[1][1]), (5, "absent words here")]
    items = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = collections.defaultdict(set)
    for item, text in items.collect():
        words = word.findall(_lower(text))
        size = min(6, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs[tuple(words[i : i + size])] |= {str(item)} if item is not None else set()
    expected = []
    for doc_id, text in texts:
        words, hit, found = word.findall(_lower(text)), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(words) - size + 1):
                if (run := tuple(words[i : i + size])) in runs:
                    hit.update(range(i, i + size))
                    found |= runs[run]
        expected.append((doc_id, len(words), len(hit), ",".join(sorted(found))))
    got = benchmark_hits(docs, items, scratch, window=6)
    _same([(r["doc_id"], r["n_words"], r["n_hit"], ",".join(r["items"])) for r in got.collect()], expected)
    assert benchmark_hits(no_docs, items, scratch).count() == 0
    assert benchmark_hits(docs, items.limit(0), scratch).where("n_hit > 0").count() == 0


def test_simhash_components(docs, no_docs, scratch):
    texts = [r for r in _texts() if r[0] is not None]
    prints = []
    for _, text in texts:
        words = WORD.findall(_lower(text))
        runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) > 3 else [words] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min(t[0] for t, h in zip(texts, group, strict=True) if h == g) for g in group}
    got = near_duplicates(docs.where("doc_id is not null"), scratch).collect()
    _same([(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got], [(t[0], p, first[g]) for t, p, g in zip(texts, prints, group, strict=True)])
    assert near_duplicates(docs, scratch).count() == len(_texts())
    assert near_duplicates(no_docs, scratch).count() == 0


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(1)
    for bits in (1, 2, 3):
        prints = rng.integers(0, 2**63, 50).astype(np.uint64)
        others = prints.copy()
        for _ in range(bits):
            others ^= np.uint64(1) << rng.integers(0, 64, 50).astype(np.uint64)
        for a, b in zip(simhash.anchors(prints, bits), simhash.anchors(others, bits), strict=True):
            assert set(a.tolist()) & set(b.tolist())


def test_repeated_words(docs, no_docs, scratch):
    texts = _texts()
    first = {}
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        for i in range(len(words) - 12 if doc_id is not None else 0):
            run = tuple(words[i : i + 13])
            first[run] = min(first.get(run, doc_id), doc_id)
    expected = []
    for doc_id, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 12 if doc_id is not None else 0):
            if first[tuple(words[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    _same(remove_repeated_words(docs, scratch).collect(), expected)
    assert sum(e[2] for e in expected) > 100
    assert remove_repeated_words(no_docs, scratch).count() == 0


def test_repeated_lines(docs, no_docs, scratch):
    out = remove_repeated_lines(docs, scratch)
    assert out.columns == docs.columns
    seen, expected = set(), {}
    for doc_id, text in sorted({r for r in _texts() if r[0] is not None and r[0] < 300}):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            run = tuple(lines[i : i + 3])
            if run in seen:
                gone.update(range(i, i + 3))
            seen.add(run)
        expected[doc_id] = "" if len(gone) == len(lines) else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    got = remove_repeated_lines(docs.where("doc_id < 300"), scratch)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert out.count() == docs.count() and remove_repeated_lines(no_docs, scratch).count() == 0


def test_repeated_long_lines(spark, scratch):
    long, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 26), ("c", 25)))
    fifty = long.rsplit(" ", 1)[0]
    texts = [f"{long}\n{half}\n\n{other}\n{fifty}", long, f"x\n {long}\ny\nz", f"{half}\n{other}\nend", half, f"{fifty}\nend", f"n\n{long}\n{half}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in remove_repeated_lines(rows, scratch).orderBy("doc_id").collect()]
    assert out == [texts[0], "", "x\ny\nz", "end", half, f"{fifty}\nend", "n"]


def test_language_model(docs, no_docs, scratch):
    model, words = train_language_model(docs, scratch)
    counts = collections.Counter(w for _, t in _texts() for w in [*WORD.findall(_lower(t)), None])
    total = sum(counts.values()) + len(counts) + 1
    expected = []
    for doc_id, text in _texts():
        tokens = [*WORD.findall(_lower(text)), None]
        expected.append((doc_id, len(tokens), len(tokens), round(sum(np.log10((counts[w] + 1) / total) for w in tokens), 6)))
    got = score_documents(docs, model, words, scratch).collect()
    _same([(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got], expected)
    assert all(r["score"] <= 0 for r in got) and sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    assert score_documents(no_docs, model, words, scratch).count() == 0
    empty, none = train_language_model(no_docs, scratch)
    assert score_documents(docs, empty, none, scratch).count() == len(_texts())


def test_training_and_scoring_together_gives_the_same_scores(docs, scratch):
    learned = docs["doc_id"] % 3 != 0
    model, words = train_language_model(docs.where(learned), scratch)
    apart = score_documents(docs, model, words, scratch).collect()
    both, together = language_model.train_and_score(docs, learned, scratch)
    assert np.allclose(both.trust, model.trust)

    def rounded(rows):
        return [(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in rows]

    _same(rounded(together.collect()), rounded(apart))


def test_filter_returns_the_level_of_every_count():
    numbers = np.random.default_rng(1).choice(1 << 32, 50_000, replace=False).astype(np.uint32)
    counts = np.arange(50_000) % 200 + 1
    bits = np.frombuffer(language_model.fill(numbers[:40_000], counts[:40_000]), np.uint8)
    found = language_model.look_up(bits, numbers)
    reached = language_model.levels(counts[:40_000])
    assert (found[:40_000] >= reached).all() and (found[:40_000] == reached).mean() > 0.98
    assert (found[40_000:] == 0).mean() > 0.98


def test_many_copies_leave_unseen_pairs_a_probability(spark, scratch):
    rng = np.random.default_rng(4)
    # Made-up texts: many copies of one, and others whose words follow each other at random.
    texts = ["one two three four five six seven eight"] * 600 + [" ".join(rng.choice(list("abcdefgh"), 20)) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = train_language_model(rows, scratch)
    assert model.trust.max() < 1
    unseen = spark.createDataFrame([(1, "two one a three"), (2, "h eight h one")], "doc_id long, text string")
    assert all(np.isfinite(r["score"]) for r in score_documents(unseen, model, words, scratch).collect())


def test_language_model_filter_grows_with_its_entries():
    for entries in (0, 10**6, 10**8, 10**10):
        assert 2 ** language_model.filter_pages(entries) * 2**18 >= 12 * entries


def test_quality_statistics_and_rules(spark, docs, no_docs, scratch):
    expected = []
    for doc_id, text in _texts():
        words, runs = WORD.findall(text or ""), collections.defaultdict(list)
        for i in range(len(words) - 2):
            runs[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    _same(with_statistics(docs).select(columns).collect(), expected)
    # Made-up texts whose quality shows in their symbols.
    rows = [(i, "plain words here " * 9 if i % 3 else "## noise $$ ** " * 9, int(i % 3 > 0)) for i in range(300)]
    labelled = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, q int"))
    quality = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    rules = learn_rules(labelled.join(quality, "doc_id"), scratch)
    rejected = labelled.withColumns(features()).withColumn("rule", decision_list(rules)).where("rule is not null")
    assert sorted(r["doc_id"] for r in rejected.collect()) == list(range(0, 300, 3))
    assert learn_rules(with_statistics(no_docs).join(quality, "doc_id"), scratch) == []


def test_toxicity_on_texts_not_seen_before(spark, docs, no_docs):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(300)]
    # Made-up texts; those with a form of "grumpf" count as toxic.
    rows = []
    for i in range(900):
        own = list(rng.choice(words, 40))
        if i % 4 == 0:
            own.insert(int(rng.integers(0, 40)), "grumpf" + str(rng.choice(words))[:2])
        rows.append((i, " ".join(own), "en", int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 700").select("doc_id", "toxic"))
    scores = model.scores([r[1] for r in rows[700:]])
    assert np.mean((scores >= 0.3) == np.array([r[3] == 1 for r in rows[700:]])) > 0.9
    scored = docs.select(toxicity.toxicity_score(docs["text"], model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored) and len(scored) == len(_texts())
    assert toxicity.train(no_docs, table.select("doc_id", "toxic")).scores([None, "x"]).shape == (2,)


@pytest.mark.parametrize("classes", [(), (0,), (1,)])
def test_no_document_is_toxic_without_labels_of_both_classes(spark, docs, scratch, classes):
    labels = [(i, c) for c in classes for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert jobs.without_toxic_documents(spark, docs, scratch).count() == len(_texts())


def test_surrogates_keep_format_distinctness_and_identity(spark, docs, no_docs, scratch):
    # Made-up personal data.
    texts = [
        "Write to Anna.K@mail.example.com or call +1 (555) 010-2233 today.",
        "anna.k@mail.example.com moved; 555-010-2233 still works. Frau Maria Krämer, Mr. John Smith, Mrs. SMITH",
        'Hosts 10.0.0.7 and 10.0.0.8; card 4111 1111 1111 1111, token = "0123456789abcdef0123"',
        *(f"host 1.2.3.{i}" for i in range(1, 10)),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in replace_personal_data(rows, b"key", scratch).orderBy("doc_id").collect()]
    found = [{(k, e) for _, k, e in surrogates.entities(t)} for t in out]
    real = {e for t in texts for _, _, e in surrogates.entities(t)}
    assert not real & {e for f in found for _, e in f}
    assert len({e for f in found for _, e in f}) == len(real)
    assert {e for e in found[0] if e[0] != "surname"} <= found[1]  # the same address and number in both texts
    assert re.fullmatch(r"Write to \w+\.\w@\w+\.\w+\.com or call \+1 \(\d{3}\) \d{3}-\d{4} today\.", out[0])
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}, token = \"[0-9a-f]{20}\"", out[2])
    given = re.search(r"Frau (\w+) .*Mr\. (\w+) ", out[1])
    assert given[1] in surrogates.FIRST_NAMES["latin", "female"] and given[2] in surrogates.FIRST_NAMES["latin", "male"]
    same = replace_personal_data(docs, b"key", scratch)
    _same(same.select("doc_id", "text").collect(), _texts())
    assert replace_personal_data(no_docs, b"key", scratch).count() == 0


@pytest.mark.parametrize("keyword", ["password", "Passwd", "PWD", "TOKEN", "Secret", "API_KEY"])
def test_secrets_are_found_after_keywords_in_any_case(keyword):
    # A made-up secret.
    assert [e for _, *e in surrogates.entities(f'{keyword} = "abcd1234efgh"')] == [["secret", "abcd1234efgh"]]


def test_people_keep_apart_and_are_replaced_without_a_title_too(spark, scratch):
    names = ["Adam", "Paul", "Leon", "Hugo", "Karl", "Otto", "Emil", "Kurt", "Hans", "Fritz", "Ernst", "Georg", "Rolf", "Uwe"]
    # Made-up people, more than there are first names to draw from.
    texts = [f"Smith is here. Mr {n} Smith met Mr Jones; later {n} Smith and SMITH's dog left. Smithy stayed." for n in names]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r["text"] for r in replace_personal_data(rows, b"key", scratch).orderBy("doc_id").collect()]
    form = r"(\w+) is here\. Mr (\w+) \1 met Mr \w+; later \2 \1 and ([A-Z]+)'s dog left\. Smithy stayed\."
    people = [re.fullmatch(form, t) for t in out]
    assert len({p[2] for p in people}) == len(names) and not {p[2] for p in people} & set(names)
    assert {p[1] for p in people} == {p[3].capitalize() for p in people} != {"Smith"}


def test_documents_are_packed_in_the_order_of_their_ids(spark, docs):
    pieces = jobs.packed(spark, docs, "").orderBy("sequence_id", "offset").collect()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in pieces]
    assert ids == sorted(ids) and set(ids) == {-1 if i is None else i for i, _ in _texts()}


def test_pipeline_stages_chain(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    assert os.environ["TOKENIZER_DIR"]
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    kept = pieces.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
