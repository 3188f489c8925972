"""Document operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from riboframe.llm.mixing import fit_mixture, mix
from riboframe.llm.near_duplicates import near_duplicates, shared_counts
from riboframe.llm.repeated_passages import remove_repeated_passages
from riboframe.llm.secrets import find_secrets, redact_secrets
from riboframe.llm.segmentation import decode_pieces, default_model_path, load_model, sample_segmentations
from riboframe.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, id string, row string"


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, shifted passages, repeated words, nulls, empty and very short ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(40)]
    out = [None, "", " \n ", "one", "One", "a b c d", "same " * 70, "x y " * 40]
    for text in base:
        own = text.split()
        out += [text, text.upper(), " ".join(own[:len(own) // 2] + ["new"] + own[len(own) // 2:]), "\n".join(own[3:])]
    return out + [" ".join(base) * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


def similar_groups(texts):
    """(number of shingles, smallest linked text) of every text, by comparing all pairs."""
    sets = []
    for text in texts:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k:k + 5]) for k in range(len(own) - 4)} if len(own) > 4 else {tuple(own)} if own else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if group[a] != group[b] and shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (n, g, i == g) for i, (n, g) in enumerate(similar_groups(texts))}


@pytest.mark.parametrize("passes", [0, 1])
def test_near_duplicates_in_a_large_group_around_the_threshold(spark, passes):
    """Invented texts that differ from one text in up to four of 150 words, more than a block holds."""
    rng = random.Random(3)
    base = [f"w{k}" for k in range(150)]
    texts = []
    for _ in range(700):
        own = list(base)
        for k in rng.sample(range(150), rng.randint(2, 4)):
            own[k] = f"new{rng.random()}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, passes=passes).collect()}
    assert found == dict(enumerate(similar_groups(texts)))


def test_sizes_of_intersections():
    rng = random.Random(9)
    sides = [[sorted(rng.sample(range(9000), rng.randint(0, 6000))) for _ in range(n)] for n in (4, 3)]
    packed = [(np.array(sum(side, []), np.uint64), np.array([len(s) for s in side])) for side in sides]
    counts = shared_counts(*packed[0], *packed[1])
    assert counts.tolist() == [[len(set(x) & set(y)) for y in sides[1]] for x in sides[0]]


def test_repeated_passages_match_a_scan(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own, gone = words(text), set()
        for k in range(len(own) - 19):
            window = tuple(own[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    rows = remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_secrets_are_found_and_hidden(spark):
    # All credentials are made up for this test.
    rows = [(1, "my password = abcdefghijkl9 end"), (2, "AKIA" + "Q7" * 8 + " token: short"), (3, "é deadbeefdeadbeef01"),
            (4, None), (5, ""), (6, "plain words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert spans == {1: [("assign", 3, 27)], 2: [("access", 0, 20)], 3: [("hex", 2, 20)], 4: [], 5: [], 6: []}
    hidden = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert hidden[1] == "my [secret] end" and hidden[3] == "é [secret]" and hidden[6] == "plain words only" and hidden[4] is None


def test_a_bare_random_key_is_found_in_a_small_table(spark):
    # The key is made up for this test.
    key = "q7Zp0LxVb3/TnW9sKfR2+uYdGh5JcE8m"
    plain = ["The weather was fine and we went to the river.", "see src/main/java/org/example/ApplicationContextFactory",
             "internationalization_of_user_interfaces", "an-article-about-the-weather-in-2019", "MAXIMUM_NUMBER_OF_CONNECTIONS"]
    docs = spark.createDataFrame([*enumerate(plain), (9, f"é use {key} for it")], "doc_id long, text string")
    spans = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert spans == {i: [] for i in range(len(plain))} | {9: [("random", 6, 6 + len(key))]}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(["sun", "tree", "house", "road", "cloud", "river"], k=6)) for _ in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " vile" + rng.choice(["r", "st", "ness"])
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    rows += [(600, None, None), (601, "", None), (602, "The sun is on the river. " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400"))
    scored = score_toxicity(docs, weights).where("row.doc_id >= 400").collect()
    assert all((r["score"] >= 0.3) == bool(r["row"]["toxic"]) for r in scored)
    assert all(len(r["sentences"]) == 1 and "vile" in r["sentences"][0] for r in scored if r["row"]["toxic"])


def test_segmentations_are_distinct_and_decode(docs, texts):
    model = load_model(default_model_path())
    found = sample_segmentations(docs, model, k=3)
    rows = found.select("row.doc_id", F.posexplode("samples").alias("n", "s")).select("doc_id", "n", "s.ids", "s.score")
    back = decode_pieces(rows, model).select("row.*", "text").toPandas()
    assert all(text == texts[i] for i, text in zip(back.doc_id, back.text))
    assert set(back.doc_id) == {i for i, text in enumerate(texts) if text}
    for _, own in back.sort_values("n").groupby("doc_id"):
        assert len({tuple(ids) for ids in own.ids}) == len(own) and own.score.is_monotonic_decreasing


def test_long_pieces_are_sampled(spark):
    model = load_model(default_model_path())
    docs = spark.createDataFrame([(1, "international")], "doc_id long, text string")
    samples = sample_segmentations(docs, model, k=5, temperature=0.5).first()["samples"]
    piece = sentencepiece.SentencePieceProcessor(model_proto=model).piece_to_id("▁international")
    assert [piece] in [s["ids"] for s in samples]


def test_indented_code_uses_pieces_of_several_spaces(spark):
    model = load_model(default_model_path())
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = "a       b" + " " * 200 + "\n        return x  "
    samples = sample_segmentations(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()["samples"]
    for sample in samples:
        pieces = [processor.id_to_piece(i) for i in sample["ids"]]
        assert any(len(piece) > 3 and set(piece) == {"▁"} for piece in pieces)
        assert processor.decode(sample["ids"]) == text


def test_samples_follow_the_probabilities_of_all_segmentations(spark):
    model = load_model(default_model_path())
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def every(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            piece = processor.piece_to_id(text[:end])
            if piece != processor.unk_id():
                for rest, weight in every(text[end:]):
                    yield (piece, *rest), weight / (2 - processor.get_score(piece))

    chance = dict(every("▁that"))
    total, n = sum(chance.values()), 20_000
    chance = {ids: weight / total for ids, weight in chance.items()}
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("that").alias("text"))
    pairs = [[tuple(s["ids"]) for s in r["samples"]] for r in sample_segmentations(docs, model).select("samples").collect()]
    assert len(chance) > 5 and all(len(set(pair)) == 2 for pair in pairs)
    for ids, p in chance.items():
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        for turn, expected in enumerate((p, second)):
            found = sum(pair[turn] == ids for pair in pairs) / n
            assert abs(found - expected) < 5 * (expected * (1 - expected) / n) ** 0.5 + 1e-3


def test_mixing_reaches_the_targets(spark):
    rows = [(i, ("aa bb cc " if i % 5 else "xx yy zz ") * 20, "many" if i % 5 else "few") for i in range(500)] + [(500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixture, scored = fit_mixture(docs.drop("domain"), docs.where("doc_id < 100"), {"many": 0.5, "few": 0.5}, bounds=(1.0, 8.0))
    kept = {r["domain"]: r["count"] for r in mix(docs, mixture).groupBy("domain").count().collect()}
    assert scored.count() == 501 and kept["many"] == 400 and abs(kept["few"] - 400) < 40


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixing_repeats_a_rare_domain_as_often_as_needed(spark, least):
    rows = [(i, ("xx yy zz " if i % 5 < 2 else "aa bb cc ") * 20, "good" if i % 5 < 2 else "other") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixture, _ = fit_mixture(docs.drop("domain"), docs, {"good": 0.9, "other": 0.1}, bounds=(least, float("inf")))
    kept = {r["domain"]: r["count"] for r in mix(docs, mixture).groupBy("domain").count().collect()}
    assert abs(kept["good"] / (kept["good"] + kept["other"]) - 0.9) < 0.01 and kept["good"] > 13 * 200


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, find_secrets, redact_secrets])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
