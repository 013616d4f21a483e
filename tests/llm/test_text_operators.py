import contextlib
import datetime as dt
import hashlib
import io
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vesta.llm import bpe, exact_dedup, language, line_quality, packing, personal_data, quality_rules, tokens
from vesta.llm.shared import bounded_sample
from vesta.session import scratch_path

# Made up for the tests: short texts in two languages, and noisy ones.
ENGLISH = ["the cat sat on the mat and looked at the dog that was in the garden", "this is a house with a door for the people"]
GERMAN = ["der hund und die katze sind nicht in dem haus mit der alten tür", "das ist ein buch für die kinder und auch für sie"]


@pytest.fixture(scope="module")
def ranks(spark):
    return tokens.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_both_vocabulary_files_agree(spark, ranks):
    assert tokens.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) == ranks


def test_tree_encoding_equals_whole_encoding(ranks):
    encoding, rnd = tokens.make_encoding(ranks), random.Random(2)
    tree = bpe.TreeEncoder(encoding, leaf=5, window=2)
    for _ in range(3000):
        text = "".join(rnd.choice(["a", "b", "'", "s", "re", "ll", "1", ".", " ", " ", "\n", "\t", "é", "　", "\x85", "!"])
                       for _ in range(rnd.randint(0, 40)))
        ids = tree.encode(text)
        assert ids == encoding.encode_ordinary(text), repr(text)
        assert tree.decode(ids) == text.encode()


def test_encoding_of_odd_texts(spark, documents, ranks):
    docs, encoding = documents(["<|endoftext|> x"]), tokens.make_encoding(ranks)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode_texts(docs, ranks).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id])
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_packing_places_every_token_once(spark, documents, ranks):
    rnd = random.Random(3)
    docs = documents(["word " * rnd.randint(1, 900) for _ in range(300)])
    pieces = packing.pack(docs, ranks, end_id=1, length=256, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    encoding = tokens.make_encoding(ranks)
    for r in docs.collect():
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[r.doc_id], key=lambda p: p.start))
        assert ids == b"".join(i.to_bytes(4, "little") for i in [*encoding.encode_ordinary(r.text or ""), 1])
    for places in by_sequence.values():
        end = 0
        for p in sorted(places, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 256
    assert sum(p.length for p in pieces) > 0.9 * 256 * len(by_sequence)
    assert packing.pack(docs.limit(0), ranks, end_id=1).count() == 0


@pytest.mark.parametrize("lengths", [[1] * 5000, [17] * 5000, [17, 40, 90, 500, 1500] * 1000, list(range(1, 2049)) * 3, []])
def test_short_pieces_get_no_padding(lengths):
    sizes = Counter(packing.room_for(n, 2048, 16) for n in lengths)
    plan = packing.plan_patterns(sizes, 2048)
    placed = Counter()
    for repeats, pattern in plan:
        assert sum(size * n for size, n in pattern.items()) <= 2048
        placed.update({size: n * repeats for size, n in pattern.items()})
    assert placed == sizes
    assert sum(repeats for repeats, _ in plan) <= 1.02 * sum(lengths) / 2048 + 1


def test_languages(spark, documents):
    labelled = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN] + [(None, "en"), ("x", None)])], "doc_id long, text string, lang string")
    model = language.fit_languages(labelled)
    docs = documents(["the dog and the unseenword", "die katze und ein unbekannteswort"])
    found = {r.doc_id: (r.lang_pred, r.lang_score, r.score) for r in language.identify_languages(docs, model).collect()}
    assert found[0][0] == "en" and found[1][0] == "de" and found[0][2] == "made up"
    assert [found[i][:2] for i in (2, 3, 4, 5)] == [("und", 0.0)] * 4
    assert all(0 <= f[1] <= 1 for f in found.values())
    empty = language.fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_against_brute_force(spark, documents):
    rnd = random.Random(4)
    clean = [" ".join(rnd.choice(" ".join(ENGLISH).split()) for _ in range(150)) for _ in range(40)]
    docs = documents([*clean, "a b c d e a b c d e", "é\x85x y #*\nline\nline\n \n ", " ".join(f"#{i}%%" for i in range(300))])
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for i, text in texts.items():
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert found[42].kept is False and not found[42].base_failed
    assert all(found[i].kept != found[i].base_failed for i in range(40))
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_texts_without_common_words_are_not_kept(spark):
    # Made up: sentences of English words in random order, and word lists in ordinary letters.
    rnd = random.Random(8)
    syllable = lambda: rnd.choice("bcdfglmnprst") + rnd.choice("aeiou")
    sentences = [" ".join(rnd.choice(" ".join(ENGLISH).split()) for _ in range(150)) for _ in range(40)]
    lists = [" ".join(syllable() + syllable() + syllable() for _ in range(150)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en" if i < 40 else None) for i, t in enumerate(sentences + lists)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, max_class_distance=1.0).collect()}
    assert all(found[i].kept for i in range(40))
    assert all(not found[i].kept and not found[i].base_failed and found[i].common_distance == 1 for i in range(40, 45))


def test_common_words_are_learned_for_every_language(spark):
    # Made up: an invented language with a few frequent words, gibberish that claims to be of it, and one without spaces.
    rnd = random.Random(9)
    invent = lambda n: "".join(rnd.choice("bdfgklmnprst") + rnd.choice("aeiou") for _ in range(n))
    frequent, nouns = [invent(1) + "k" for _ in range(12)], [invent(3) for _ in range(3000)]
    good = [" ".join(rnd.choice(frequent if i % 2 else nouns) for i in range(150)) for _ in range(30)]
    gibberish = [" ".join(invent(4) for _ in range(150)) for _ in range(10)]
    english = [" ".join(rnd.choice(" ".join(ENGLISH).split()) for _ in range(150)) for _ in range(30)]
    unspaced = [" ".join(invent(12) for _ in range(150)) for _ in range(30)]
    rare = [" ".join(invent(5) for _ in range(150)) for _ in range(3)]
    rows = [(text, lang) for texts, lang in ((good, "new"), (gibberish, "new"), (english, "en"), (unspaced, "unspaced"), (rare, "rare"))
            for text in texts]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs, max_class_distance=1.0).collect()}
    assert [i for i in found if not found[i]] == list(range(30, 40))


def test_distances_equal_the_plain_formula():
    rnd = np.random.default_rng(1)
    counts, shares = rnd.poisson(1.0, (50, 12)).astype(float), rnd.dirichlet(np.full(12, 0.2), 3)
    counts[7], shares[1, :6] = 0, 0
    shares /= shares.sum(axis=1, keepdims=True)

    def plain(p, q):
        m = (p + q) / 2
        kl = lambda x: sum(a * np.log2(a / b) for a, b in zip(x, m) if a > 0)
        return np.sqrt((kl(p) + kl(q)) / 2)
    row, column = np.nonzero(counts)
    found = quality_rules.References([], shares, shares).distances(row, column, counts[row, column], 50, shares)
    wanted = [min(plain(c / c.sum(), q) for q in shares) if c.any() else 1 for c in counts]
    assert np.allclose(found, wanted)


def test_line_quality_on_unseen_documents(spark, documents):
    rnd = random.Random(5)

    def text(good):
        line = lambda: " ".join(rnd.choice(ENGLISH[0].split()) for _ in range(12))
        return "\n".join(line() + "." if good else line().upper().replace(" ", "!! ") for _ in range(6))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit_lines(labelled.where("doc_id < 180"))
    found = {r.doc_id: r for r in line_quality.score_lines(labelled, model).collect()}
    assert all(found[i].predicted == quality for i, _, quality in rows)
    odd = line_quality.score_lines(documents([]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and {r.score for r in odd if r.doc_id < 3} == {0.0}


def test_a_sample_is_taken_before_texts_are_joined_with_labels(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    labelled = docs.join(spark.range(400).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")), "doc_id")
    sample = bounded_sample(labelled, "doc_id", 100)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan[plan.index("Join"):] and "xxhash64" not in plan[:plan.index("Join")]
    assert 50 < sample.count() < 150


def test_one_very_long_labelled_document_fits(spark):
    # Made up: 300,000 lines in one document beside short ones.
    rows = [(0, "the cat sat on the mat.\n" * 300_000, 1)]
    rows += [(i, "the cat sat on the mat.\n" * 3 if i % 2 else "%% ## !!\n" * 3, i % 2) for i in range(1, 40)]
    docs = spark.createDataFrame([*rows, (None, "the cat", 1)], "doc_id long, text string, quality int")
    chains = line_quality.labelled_chains(docs, "doc_id", "text", "quality", lines=200)
    assert chains.count() == 1500 + 40 and chains.agg(F.max(F.length("features"))).head()[0] == 200 * 27
    model = line_quality.fit_lines(docs, max_chains=300, rounds=30)
    scores = {r.doc_id: r.predicted for r in line_quality.score_lines(docs.where("doc_id > 0"), model).collect()}
    assert scores == {i: i % 2 for i in range(1, 40)}


def test_chain_probabilities_equal_all_labellings():
    rnd = np.random.default_rng(2)
    good, steps = rnd.normal(size=5), rnd.normal(size=(2, 2))
    weights = {states: np.exp(good @ np.array(states) + sum(steps[a, b] for a, b in zip(states, states[1:])))
               for states in itertools.product((0, 1), repeat=5)}
    wanted = sum(w * np.array(states) for states, w in weights.items()) / sum(weights.values())
    assert np.allclose(line_quality.marginals(good[None], steps, np.ones((1, 5), bool))[0][0], wanted)


def test_exact_copies_over_two_batches(spark, documents):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(documents(["x", "y", "x"]), index).collect()}
    assert not first[0].kept and first[0].keep_id == 2 and first[2].kept and first[2].group_size == 2
    assert first[3].keep_id == first[4].keep_id == 4 and first[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    again = exact_dedup.DigestIndex(spark, index.path, buckets=4)
    batch = spark.createDataFrame([(100, "x"), (101, "new"), (102, "new")], "doc_id long, text string")
    second = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(batch, again).collect()}
    assert second == {100: (2, False), 101: (102, False), 102: (102, True)}
    repeated = exact_dedup.deduplicate(batch, again).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in repeated} == second
    assert not any(r.kept for r in exact_dedup.deduplicate(batch, again, batch_id="delivered again").collect())
    assert exact_dedup.deduplicate(batch.limit(0), again).count() == 0


def test_a_failed_batch_is_repeated_with_the_same_verdicts(spark, documents, monkeypatch):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    docs = documents(["x", "y", "x"])
    append = index.append

    def append_half(entries):
        append(entries.where("hex(digest) < '8'"))
        raise RuntimeError("lost while writing")

    monkeypatch.setattr(index, "append", append_half)
    with pytest.raises(RuntimeError):
        exact_dedup.deduplicate(docs, index)
    monkeypatch.setattr(index, "append", append)
    got = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, index).collect()}
    fresh = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    assert got == {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, fresh).collect()}
    assert index.entries().groupBy("digest").count().where("count > 1").count() == 0


def test_pseudonyms_keep_format_and_links(spark, documents):
    # Invented personal data.
    card, phone, date = "4111 1111 1111 1111", "+1 (555) 555-0100", "2024-02-29"
    docs = documents([f"{card}, {phone}; {date} a.b@example.com 10.1.2.3", f"call {phone} password=abcdef0123456789"])
    found = {r.doc_id: r for r in personal_data.pseudonymise(docs, "key").collect()}
    new = re.fullmatch(r"(\d{4} \d{4} \d{4} \d{4}), (\+1 \(\d{3}\) \d{3}-\d{4}); (\d{4}-\d\d-\d\d) (\S+@example\.invalid) ([\d.]+)", found[0].text)
    assert new and found[0].n_replaced == 5 and not {card, phone, date} & set(new.groups())
    digits = [int(d) for d in new[1].replace(" ", "")][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)
    assert new[2] in found[1].text and "abcdef" not in found[1].text
    assert found[2].text is None and found[3].text == "" and found[5].text == "!!! 123"


def test_only_valid_card_numbers_are_replaced(spark):
    # Invented numbers; the cards are well-known test numbers.
    card = "4111 1111 1111 1111"
    texts = ["10 20 30 40 50 60 70", "order 1234567890123456", f"{card} 123", f"2024 {card} 12", "x 378282246310005.",
             "1001 555-555-0100 7", "12345 12345 123 10.1.2.3", f"{card}, 1 2 3 {card} {card}", " ".join(map(str, range(100, 130)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.text, r.n_replaced) for r in personal_data.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    new = found[2][0][:19]
    assert new != card and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new)
    assert [found[i] for i in (0, 1, 8)] == [(texts[i], 0) for i in (0, 1, 8)]
    assert found[2] == (f"{new} 123", 1) and found[3] == (f"2024 {new} 12", 1) and found[7] == (f"{new}, 1 2 3 {new} {new}", 3)
    assert re.fullmatch(r"x \d{15}\.", found[4][0]) and found[4][0] != texts[4]
    assert found[5][0].startswith("1001 ") and "555-0100" not in found[5][0] and found[5][1] == 1
    assert found[6][0].startswith("12345 12345 123 ") and "10.1.2.3" not in found[6][0] and found[6][1] == 1


def test_very_long_values_are_read_in_one_pass(spark):
    # Made up for the test: an address with 100,000 domain parts, and 100,000 numbers with a test card at either end.
    card = "4111 1111 1111 1111"
    texts = ["a@b" + ".c" * 100_000, " ".join([card, *["12 345"] * 50_000, card])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    mail, numbers = personal_data.pseudonymise(docs, "key").orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    assert re.fullmatch(r"person-\w+@example\.invalid", mail.text) and mail.n_replaced == 1
    assert numbers.n_replaced == 2 and numbers.text[19:-19] == texts[1][19:-19] and numbers.text[:19] == numbers.text[-19:] != card


def test_dates_stay_dates_and_invalid_ones_stay_as_they_are(spark):
    days = ["1900-01-01", "2099-12-31", "2000-02-29", "2023-02-30", "1999-13-01"]
    docs = spark.createDataFrame([(i, f"on {d}.") for i, d in enumerate(days)], "doc_id long, text string")
    found = [r.text[3:-1] for r in personal_data.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert found[3:] == days[3:] and all(new != old and dt.date.fromisoformat(new) for new, old in zip(found[:3], days))
    every = spark.range(73_049).select(personal_data.permuted(F.col("id"), *personal_data.DAYS, F.lit("k"), "date").alias("p"))
    assert every.where("p between 0 and 73048").distinct().count() == 73_049


def test_the_key_is_needed_and_in_no_plan(spark, documents):
    docs = documents(["call 555-555-0100"]).withColumn("n_replaced", F.lit("kept by another name"))
    found = personal_data.pseudonymise(docs, "very-secret-key", count_col="n_values")
    found.collect()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("extended")
        found.explain("codegen")
    assert "regexp" in plan.getvalue() and "very-secret-key" not in plan.getvalue()
    assert found.columns == [*docs.columns, "n_values"]
    with pytest.raises(ValueError):
        personal_data.pseudonymise(docs, "")


def test_samples_of_tables_far_above_their_size(spark):
    big = spark.range(3_000_000)
    assert bounded_sample(big, "id", 2).count() < 20
    assert 700 < bounded_sample(big, "id", 1000).count() < 1300
    assert 700 < bounded_sample(big.selectExpr("cast(null as long) as id"), "id", 1000).count() < 1300
    assert bounded_sample(big.limit(5), "id", 5).count() == 5


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(personal_data.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), F.lit("k"), "t").alias("p"))
    assert {r.p for r in numbers.collect()} == {f"{i:03}" for i in range(1000)}
