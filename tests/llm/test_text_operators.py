"""Language-model operators against brute-force statements of their rules, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (benchmark_leaks, chat_format, language_model, near_duplicates, packing, quality,
                         repeated_passages, surrogates, token_files, url_filter)
from vitrine.llm.tokens import TextEncoder, text_encoder, tokenizer_file
from vitrine.llm.workers import small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names the operators use inside; they must not disturb them.
SCHEMA = "doc_id long, text string, id string, version int, bucket string, shard int, length string"


def made_up_texts():
    """Random words with shared passages, near and exact copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = some(30), some(120)
    texts = [f"{some(40)} {shared} {some(40)}" for _ in range(6)] + [base] * 4
    for i in range(12):
        changed = base.split()
        for _ in range(i // 2):
            changed[rng.randrange(120)] = f"new{rng.random()}"
        texts.append(" ".join(changed))
    return texts + ["", " \t\n ", None, "one", "two words", "a b c a b c a b c", "é\x85É \u2003x", some(3000), "same same same " * 30]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1, "y", 2, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "lost id", "x", 1, "y", 2, "z")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows, key="doc_id"):
    return {r[key]: r for r in rows.collect() if r[key] is not None}


def windows(words, n):
    return list(zip(*(words[i:] for i in range(n))))


@pytest.mark.parametrize("block", [4000, 3])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, block):
    sets = [frozenset(windows(w, 3) or ([tuple(w)] if w else [])) for w in
            (WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_duplicates.near_duplicates(docs, 3, 85, block=block))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_documents_of_one_template_are_confirmed_in_bounded_blocks(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    template = some(100)
    texts = [f"{template} {some(40)}" for _ in range(300)]
    texts += [f"{t} more" for t in texts[:20]]
    real = near_duplicates._confirmed_links

    def bounded(percent):
        confirm = real(percent)

        def checked(batches):
            batches = list(batches)
            sizes = Counter(key for b in batches for key in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
            if max(sizes.values(), default=0) > 150:
                raise ValueError("too many documents in one block")
            yield from confirm(iter(batches))
        return checked

    monkeypatch.setattr(near_duplicates, "_confirmed_links", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicates(docs, 3, 85, block=20))
    assert {i: r.component_id for i, r in found.items()} == {i: i if i < 300 else i - 300 for i in range(320)}


@pytest.mark.parametrize("shard_bytes", [500_000, 300])
def test_repeated_passages_equal_window_sets(docs, texts, empty, shard_bytes):
    first = {}
    split = [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for window in windows(words, 13):
            first.setdefault(window, i)
    found = by_id(repeated_passages.remove_repeated_passages(docs, shard_bytes=shard_bytes))
    for i, words in enumerate(split):
        gone = {p + k for p, w in enumerate(windows(words, 13)) if first[w] < i for k in range(13)}
        assert found[i].text == " ".join(w for p, w in enumerate(words) if p not in gone), i
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_suffix_automaton_matches_substring_search():
    rng = random.Random(2)
    for _ in range(60):
        passages = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 15))) for _ in range(4)]
        text, automaton = "".join(rng.choice("ab") for _ in range(20)), repeated_passages.SuffixAutomaton()
        for owner, passage in enumerate(passages):
            automaton.add(list(passage), owner)
        automaton.finish(3)
        got = {i for a, b in automaton.repeated(list(text), 3, 2) for i in range(a, b)}
        assert got == {p + k for p in range(18) if any(text[p:p + 3] in x for x in passages[:2]) for k in range(3)}


def test_language_model_probabilities_add_up_and_beat_the_baseline(spark, docs, texts, empty):
    train = docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False)))
    found = by_id(language_model.score_texts(train))
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in t)
        assert found[i].base_score == pytest.approx(base) and found[i].held_out == (i % 4 == 0)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in counts for w in t), n)
    held_out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    model = language_model.learn(train.where("train").select("text"), language_model.new_run_dir(spark, "model-test"))
    words = 10 ** model.word_log(model.counts)
    assert words.sum() + 10 ** model.unknown == pytest.approx(1)
    for context in range(0, len(model.words), 17):
        seen = model.pairs >> 32 == context
        lower = words[model.pairs[seen] & 0xFFFFFFFF].sum()
        assert (10 ** model.pair_log[seen]).sum() + 10 ** model.backoff[context] * (1 - lower) == pytest.approx(1)
    assert language_model.score_texts(empty.withColumn("train", F.lit(True))).count() == 0
    assert all(math.isfinite(r.score) for r in language_model.score_texts(docs.withColumn("train", F.lit(False))).collect())


def test_language_model_scores_do_not_depend_on_what_is_broadcast(docs):
    train = docs.withColumn("train", F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False)))
    whole, joined, mixed = (by_id(language_model.score_texts(train, share=share)) for share in (1e-9, 0.5, 2e-3))
    for i, r in whole.items():
        for other in (joined[i], mixed[i]):
            assert other.score == pytest.approx(r.score) and other.base_score == pytest.approx(r.base_score) and other.n_known == r.n_known


def test_language_model_matches_plain_katz_whatever_the_chunks_and_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 400)  # many blocks
    found = by_id(language_model.score_texts(docs.repartition(3).withColumn("train", F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))), share=2e-3))
    tokens = [["\n", *WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    words = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t[1:])
    pairs = Counter(p for i, t in enumerate(tokens) if i % 4 for p in zip(t, t[1:]))
    factors = [language_model.discounts(Counter(c.values())) for c in (words, pairs)]
    kept_words, kept_pairs = ({k: n * (f[n] if n <= 5 else 1) for k, n in c.items()} for c, f in zip((words, pairs), factors))
    n = sum(words.values())
    total = n + (sum(kept_words.values()) >= n)
    alone = lambda w: kept_words[w] / total if w in words else 1 - sum(kept_words.values()) / total
    given, lower = Counter(), Counter()
    for (context, word), kept in kept_pairs.items():
        given[context] += kept
        lower[context] += alone(word)
    room = {c: words[c] + (given[c] > words[c] - 1e-9) for c in given}
    chance = lambda c, w: (kept_pairs[c, w] / room[c] if (c, w) in pairs else
                           alone(w) * ((1 - given[c] / room[c]) / (1 - lower[c]) if c in room else 1))
    for i, t in enumerate(tokens):
        assert found[i].score == pytest.approx(sum(math.log10(chance(c, w)) for c, w in zip(t, t[1:]))), i


def test_language_model_sends_small_numbers_in_few_bytes():
    numbers = np.minimum(np.random.default_rng(3).pareto(0.6, 100_000) * 10, 1e6).astype(np.int64)
    for some in (numbers, numbers[:1], numbers[:0], -numbers, numbers << 40):
        assert np.array_equal(language_model._unpacked(language_model._packed(some)), some)
    assert len(language_model._packed(numbers)) < 2 * len(numbers)


def test_token_files_hold_every_text(spark, docs, texts, empty):
    encoder = text_encoder(tokenizer_file())
    manifest = token_files.write_token_files(docs, token_files.new_run_dir(spark, "files-test"), tokenizer_file(), 1)
    found, start = by_id(token_files.read_token_files(manifest)), 2 + len(encoder.encode("lost id")) - 1
    for i, text in enumerate(texts):
        ids = np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), i
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(
        empty, token_files.new_run_dir(spark, "files-test"), tokenizer_file(), 1)).count() == 0


def test_words_are_encoded_once_whatever_their_case_and_following_signs():
    encoder = TextEncoder(tokenizer_file())
    encoder.encode("Fjord fjord fjord, FJORD. Fjord, fjord.")
    assert set(encoder.words) == {"fjord", ",", "."}


def test_encoder_equals_the_tokenizer_on_odd_texts():
    encoder, rng = TextEncoder(tokenizer_file(), max_words=3000), random.Random(3)
    # Made-up mixtures of letters, signs, accents, white space and the tokenizer's own control strings.
    signs = [*"abAB'',.;<|>019stremvld  \t\n\x0b\x1c\x85\xa0\u0338\u0301\u0307éÉßİıΣςǅ…²٣中각한ʰ_^`{~\x00ŉﬁΩ", "<|endoftext|>", "'re", "'S", "don't"]
    odd = ["", " ", None, *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000))]
    column = pa.array(["sliced off", *odd])[1:]
    for text, ids in zip(odd, encoder.encode_column(column), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert [encoder.encode(t).tolist() for t in ("", " ", None)] == [[]] * 3


def test_idle_workers_hold_no_words(spark, docs):
    def held(batches):
        from vitrine.llm.tokens import _encoders
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(len(e.words) for e in _encoders.values())]})

    for encode in (lambda: packing.pack_documents(docs, tokenizer_file()),
                   lambda: token_files.write_token_files(docs, token_files.new_run_dir(spark, "files-test"), tokenizer_file(), 1)):
        encode()
        assert {r.n for r in spark.range(0, 80, 1, 8).mapInArrow(held, "n long").collect()} == {0}


def test_small_batches_bound_the_bytes_of_long_texts(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    long_texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("ab "), 100_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        found = long_texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r.n for r in found) == 60 and max(r.size for r in found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_elias_fano_gives_every_value_back():
    for seed, top in ((1, 10), (2, 10_000), (3, 1 << 40)):
        values = np.sort(np.random.default_rng(seed).integers(0, top, 2000))
        coded = token_files.EliasFano.encode(values)
        assert (coded.values() == values).all() and [coded[i] for i in range(0, 2000, 37)] == values[::37].tolist()
        assert len(coded.low) + len(coded.high) + coded.samples.nbytes < 2000 * (3 + math.log2(top / 2000 + 1)) / 8 + 50


def test_packing_places_each_piece_once_without_gaps(docs, texts, empty):
    rows = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    sequences, whole = {}, Counter()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole[r.doc_id] += r.length
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    encoder = text_encoder(tokenizer_file())
    assert all(whole[i] == len(encoder.encode(t)) + 1 for i, t in enumerate(texts))
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_layout_is_close_to_the_fewest_sequences():
    rng = random.Random(1)
    for _ in range(30):
        sizes = Counter(rng.randrange(1, 101) for _ in range(rng.randrange(1, 400)))
        runs = packing.layout(sizes, 100)
        used = 1 + max(s + -(-n // each) - 1 for _, _, n, s, each, _ in runs)
        large = sum(n for k, n in sizes.items() if k > 50)
        assert used <= 1.1 * max(large, -(-sum(k * n for k, n in sizes.items()) // 100)) + 1
        assert Counter({k: sum(r[2] for r in runs if r[0] == k) for k in sizes}) == sizes


def test_quality_statistics_equal_plain_counts(spark, docs, texts, empty):
    labels = spark.createDataFrame([(i,) for i in range(6)], "doc_id long")
    found = by_id(quality.judge_quality(docs, labels))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        times = Counter(windows(words, 3))
        repeated = {p + k for p, w in enumerate(windows(words, 3)) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(empty, labels).count() == 0


def test_leaks_find_copies_and_paraphrases_only(spark, docs, empty):
    item = "Which river flows through the old harbour town near seven granite bridges ? The answer is the Brellow ."
    changed = item.replace("old", "ancient").replace("near", "by")
    texts = spark.createDataFrame([(1, f"x y z {item} q"), (2, f"{'lead ' * 50}{changed.upper()}"), (3, "the river is near the town"), (4, None), (5, "")],
                                  "doc_id long, text string").union(docs.select("doc_id", "text").where("doc_id > 5"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = benchmark_leaks.with_leaks(texts, benchmark).where("size(leaks) > 0").collect()
    assert sorted((r.doc_id, [x.item_id for x in r.leaks]) for r in found) == [(1, [7]), (2, [7])]
    assert benchmark_leaks.with_leaks(empty, benchmark).count() == 0
    assert benchmark_leaks.with_leaks(texts, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_find_every_copy_of_thousands_of_items(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(20_000)]
    some = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    items = [some(rng.randrange(15, 40)) for _ in range(4000)]
    texts = spark.createDataFrame([(i, f"{some(rng.randrange(60))} {item} {some(60)}") for i, item in enumerate(items)],
                                  "doc_id long, text string").repartition(4)
    found = benchmark_leaks.with_leaks(texts, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    missed = found.where("not exists(leaks, x -> x.item_id = doc_id and x.share > 0.999)")
    assert [r.doc_id for r in missed.select("doc_id").collect()] == []


def test_leaks_find_paraphrases_among_more_items_than_one_search_takes(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(20_000)]
    some = lambda n: [words[int(len(words) * rng.random() ** 3)] for _ in range(n)]
    items = [(i, some(rng.randrange(20, 40)), some(5)) for i in range(benchmark_leaks.ITEMS_PER_SEARCH + 500)]
    changed = lambda item: [w if rng.random() > 0.25 else f"other{rng.random()}" for w in item]
    texts = [(i, " ".join([*some(rng.randrange(60)), *changed(item), *answer, *some(60)])) for i, item, answer in items if i % 4 == 0]
    benchmark = spark.createDataFrame([(i, " ".join(item), " ".join(answer)) for i, item, answer in items], "item_id long, text string, answer string")
    found = benchmark_leaks.with_leaks(spark.createDataFrame(texts * 2, "doc_id long, text string").repartition(4), benchmark, answer="answer")
    right = found.where("exists(leaks, x -> x.item_id = doc_id)").count()
    assert right >= 0.9 * 2 * len(texts)
    assert found.where("exists(leaks, x -> x.item_id != doc_id)").count() == 0
    assert found.where("size(leaks) > 1").count() == 0


def test_surrogates_are_consistent_distinct_and_of_the_same_form(spark, empty):
    # Made-up personal data.
    rows = [(1, "Mail ann.5@corp1.example.com or ANN.5@CORP1.EXAMPLE.COM, call +1 (212) 555-0101 from 10.1.2.3."),
            (2, "ann.5@corp1.example.com paid with 4111 1111 1111 1111; token = \"abc123def4567890\". Mrs Anna Smith left."),
            (3, None), (4, ""), (4, "version 3.0 of 12 items")]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), key="k").collect()
    one, two = (next(r.text for r in found if r.doc_id == i) for i in (1, 2))
    mail = re.search(r"\S+@\S+\.com", one)[0]
    assert mail in two and mail.upper() in one and "ann.5" not in (one + two).lower()
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} from (\d+\.){3}\d+\.$", one) and "555-0101" not in one and "10.1.2.3" not in one
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", two)[0].replace(" ", "")
    assert surrogates._check_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert "abc123def" not in two and re.search(r"Mrs (\w+) \w+ left", two)[1].endswith(surrogates.ENDINGS["given-f", "latin"])
    assert sorted("-" if r.text is None else r.text for r in found if r.doc_id > 2) == ["", "-", "version 3.0 of 12 items"]
    many = spark.createDataFrame([(i, f"Mr {chr(65 + i % 26)}{chr(97 + i // 26)}x") for i in range(300)], "doc_id long, text string")
    assert surrogates.replace_personal_data(many, key="k").select("text").distinct().count() == 300
    assert surrogates.replace_personal_data(empty).count() == 0


def test_chat_round_trip_with_control_strings_in_texts(spark):
    # Made-up chat turns, some quoting the template or its escapes.
    hard = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|x", "ends with <", "|> <|", "", None, "$1 \\ é\n", "assistant\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)] + [(2, 0, None, "a"), (2, 0, "r\n<%0A", "b"), (None, 1, "user", "c")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(frame)
    assert all(r.round_trip and r.formatted == "".join(s.text for s in r.segments) for r in formatted.collect())
    told = by_id(chat_format.formatted_digests(formatted), "conv_id")[1]
    trained = "".join(t or "" for t in hard[1::2])
    whole = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:len(hard)])
    assert (told.n_turns, told.loss_chars, told.loss_sha256, told.turns_sha256) == (
        len(hard), len(trained), hashlib.sha256(trained.encode()).hexdigest(), hashlib.sha256(whole.encode()).hexdigest())
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
            "x://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"), "http://b.net?q": ("b.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    frame = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = url_filter.filter_urls(frame, url_filter.CRAWL_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls
    with pytest.raises(ValueError):
        url_filter.filter_urls(frame, url_filter.CRAWL_RULES, max_rules=3)


def test_filtering_on_the_quality_verdict_plans_quickly(spark, docs):
    labels = spark.createDataFrame([(i,) for i in range(6)], "doc_id long")
    judged = quality.judge_quality(docs, labels)
    assert judged.where("kept").count() == sum(r.kept for r in judged.collect())
