"""Tests for text deobfuscation and toxicity classification. All insults are synthetic test data."""

from __future__ import annotations

import cProfile
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from skytally.llm import lattice, toxicity
from skytally.llm.character_model import (
    COST_UNITS_PER_NAT,
    WORD_START_PADDING,
    CharacterModel,
    count_ngrams,
    extract_char_ngrams,
    pack_chars,
)
from skytally.llm.deobfuscation import Deobfuscator, get_outgoing_arcs
from skytally.llm.queries import toxicity_scores, training_labels
from skytally.sources.tables import read_table, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)

PROSE = "you are a silly fool and a total nitwit, but a good book is still worth all the noise in this little room"


@pytest.fixture(scope="module")
def language(spark):
    return CharacterModel(count_ngrams(make_documents_df(spark, [PROSE] * 3)))


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    return toxicity.train(
        read_table(spark, large_sample_dir, "documents"),
        training_labels(spark, large_sample_dir),
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def distinct_words(prefix):
    return " ".join(
        prefix + "".join(syllables)
        for syllables in product("ba le mi no ru sa to".split(), repeat=5)
    )


def collect_scores(docs, model):
    return [row.toxicity.score for row in toxicity.with_toxicity(docs, model).collect()]


@pytest.mark.parametrize(
    ("observed", "meant"),
    [
        ("$1lly F00L!", "silly fool"),
        ("a t0t4l n1+w!7", "a total nitwit"),
        ("you n i t w i t and", "you nitwit and"),
        ("f.o.o.l n-i-t_w*i-t", "fool nitwit"),
        ("the nit wit", "the nitwit"),
        ("foooooool niitwiiit", "fool nitwit"),
        ("f 0 0 0 o l", "fool"),
        ("ph()()l |\\|itvvit", "fool nitwit"),
        (
            "ｆｏｏｌ f\N{CYRILLIC SMALL LETTER O}ol ni\N{ZERO WIDTH SPACE}twít",
            "fool fool nitwit",
        ),
        ('a 51117 "9c4e2f00f001e38e94b51027084989f9"', "a"),
        ("A good book, 2024; (still) all...", "a good book still all"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(language, observed, meant):
    assert Deobfuscator(language).restore(observed).split() == meant.split()


# The hash and the obfuscated words are synthetic test data.
@pytest.mark.parametrize(
    "observed",
    [
        "https://example.org/9c4e2f00f001e38e94b51027084989f9/nitwit",
        '{"text":"n1twit","id":"9c4e2f00f001e38e94b51027084989f9"}',
        "a total |\\|17\\/\\/17 and",
    ],
)
def test_decodes_words_adjacent_to_hashes_or_without_letters(language, observed):
    words = Deobfuscator(language).restore(observed).split()
    assert "nitwit" in words and "fool" not in words


def test_long_letter_run_is_not_treated_as_hash(language):
    assert Deobfuscator(language).restore(f"tot{'a' * 30}l").split() == ["total"]


@pytest.mark.parametrize("observed", ["a11", "g0o.d", "b 0 0k", "i$ 4", "t|-|3e"])
def test_decode_finds_minimum_cost_path(language, observed):
    def enumerate_paths(position, decoded, cost):
        if position > len(observed):
            yield cost + sum(
                language.cost(ngram)
                for word in decoded.split()
                for ngram in extract_char_ngrams(word)
            ), decoded.split()
            return
        for width, letter, channel_cost, is_repeat in get_outgoing_arcs(
            observed + " ", position
        ):
            if not is_repeat or decoded.endswith(letter):
                yield from enumerate_paths(
                    position + width,
                    decoded if is_repeat else decoded + letter,
                    cost + channel_cost,
                )

    assert (
        Deobfuscator(language).decode(observed).split()
        == min(enumerate_paths(0, "", 0.0))[1]
    )


def test_per_token_restore_matches_full_text_decode(model):
    # The texts are synthetic and randomly corrupted.
    deobfuscator = Deobfuscator(CharacterModel(model.gram_counts))
    rng = Random(1)
    words = "the and of a that with idiot moron loser stupid pathetic worthless disgusting".split()
    for _ in range(500):
        original = " ".join(rng.choices(words, k=6))
        char_variants = (
            (char, char * 2, f"{char} ", f"{char} {char}", f"{char}. ", "!")
            for char in original
        )
        text = " ".join(
            "".join(
                rng.choices(variants, (40, 2, 6, 1, 1, 1))[0]
                for variants in char_variants
            ).split()
        )
        assert deobfuscator.restore(text).split() == deobfuscator.decode(text).split()


@pytest.mark.parametrize("has_room", [True, False])
def test_batch_restore_matches_per_text_decode(model, monkeypatch, has_room):
    # The obfuscated texts are synthetic test data.
    texts = [
        "",
        "the idi",
        "ot and",
        " ",
        "1|)107 (a) l()ser",
        "stvvpid vvvorthless",
        "oδoς - 中字",
        "fifi . 한국어입니다",
    ]
    texts += [
        "the " * 200,
        "i d i o t " * 40,
        "m0ron/" * 100,
        "\U00020000a 1diot",
        "m😀oron",
        "a\N{NO-BREAK SPACE}lo ser",
    ]
    if not has_room:
        monkeypatch.setattr(lattice, "_BYTES_PER_CHARACTER", 0)
        monkeypatch.setattr(lattice, "_LEAST_BYTES", 0)
    deobfuscator = Deobfuscator(CharacterModel(model.gram_counts))
    expected = [deobfuscator.decode(" ".join(text.split())).split() for text in texts]
    assert [
        restored.split() for restored in deobfuscator.restore_all(texts)
    ] == expected
    assert deobfuscator.restore_all([]) == []


def test_vectorized_costs_match_scalar_costs(spark):
    model = CharacterModel(
        count_ngrams(make_documents_df(spark, [PROSE, "déjà дурак 한국어입니다"]))
    )
    ngrams = [
        ngram
        for word in "fool foal déjà déjo дурак 한국어입니다 한국a xyz".split()
        for ngram in extract_char_ngrams(word)
    ] * 2
    histories, letters = np.array(
        [(pack_chars(ngram[:-1]), ord(ngram[-1])) for ngram in ngrams]
    ).T
    for _ in range(2):
        assert model.costs(histories, letters) / COST_UNITS_PER_NAT == pytest.approx(
            list(map(model.cost, ngrams)), abs=1e-9
        )


def test_restore_makes_fewer_function_calls_than_tokens(language):
    text = distinct_words("still")
    deobfuscator = Deobfuscator(language)
    with cProfile.Profile() as profile:
        deobfuscator.restore(text)
    assert sum(entry.callcount for entry in profile.getstats()) < len(text.split())


def test_memory_usage_does_not_grow_with_distinct_tokens(language):
    deobfuscator = Deobfuscator(language)
    deobfuscator.restore(PROSE)
    tracemalloc.start()
    try:
        for prefix in ("still", "total", "noise"):
            deobfuscator.restore(distinct_words(prefix))
        assert tracemalloc.get_traced_memory()[0] < 2**20
    finally:
        tracemalloc.stop()


def test_detects_word_like_obfuscations_present_in_training_corpus(
    spark, large_sample_dir
):
    # These obfuscations are synthetic test data.
    obfuscated_words = [
        "lo ser",
        "mor on",
        "morron",
        "idiiot",
        "stuupid",
        "idi\N{CYRILLIC SMALL LETTER O}t",
    ]
    rows = [
        (-i, f"the {word} and that") for i, word in enumerate(obfuscated_words, start=1)
    ]
    injected_df = create_small_df(spark, rows, "doc_id bigint, text string")
    docs = (
        read_table(spark, large_sample_dir, "documents")
        .select("doc_id", "text")
        .union(injected_df)
    )
    trained_model = toxicity.train(docs, training_labels(spark, large_sample_dir))
    assert toxicity.drop_toxic(injected_df, trained_model).collect() == []


def test_language_model_counts_all_word_occurrences(spark):
    model = CharacterModel(
        count_ngrams(make_documents_df(spark, ["Ab ab, (ab)", None, "ac 4b"]))
    )
    assert model.cost(WORD_START_PADDING + "a") < 0.01
    assert model.cost("  ac") - model.cost("  ab") == pytest.approx(1.0986, abs=1e-3)


def test_ngram_counts_are_exact_and_size_limit_prunes_only_rarest(spark, caplog):
    rng = Random(1)
    words = ["".join(rng.sample(string.ascii_lowercase, 6)) for _ in range(800)] + [
        "often"
    ] * 500
    expected = Counter(
        zlib.crc32(ngram.encode())
        for word in words
        for ngram in extract_char_ngrams(word)
    )
    docs = make_documents_df(spark, words)
    counts = dict(count_ngrams(docs).tolist())
    assert expected.items() <= counts.items() and "back off" not in caplog.text

    pruned_counts = dict(count_ngrams(docs, max_grams=1000).tolist())
    assert 0 < len(pruned_counts) <= 1000 and "back off" in caplog.text
    assert pruned_counts == {
        key: count
        for key, count in counts.items()
        if count >= min(pruned_counts.values())
    }


def test_large_alphabet_retains_millions_of_ngrams_without_pruning(spark):
    # Synthetic text made of random Chinese characters.
    rng = Random(1)
    alphabet = [chr(code_point) for code_point in range(0x4E00, 0x9FA5)]
    texts = [
        " ".join("".join(rng.sample(alphabet, 12)) for _ in range(100))
        for _ in range(1200)
    ]
    counts = count_ngrams(make_documents_df(spark, texts).repartition(8))
    assert len(counts) > 2**23 and counts["count"].min() == 1


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id", "left"
    )
    scored_pdf = scored_df.toPandas()
    assert (
        len(scored_pdf) == len(load_sample_texts(large_sample_dir))
        and scored_pdf.score.between(0, 1).all()
    )
    positive_rate_by_label = (
        scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.01


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    obfuscated_words = [
        "1d10t",
        "s t u p i d",
        "m.0.r.0.n",
        "looooser",
        "p4th3t1c",
        "w0rthle$$",
        "d i s g u 5 t i n g",
    ]
    long_text = "the and of that with " * 50_000
    *toxic_scores, clean_score = collect_scores(
        make_documents_df(
            spark,
            [
                *(f"the {word} and" for word in obfuscated_words),
                long_text + "1d10t",
                long_text,
            ],
        ),
        model,
    )
    assert min(toxic_scores) > toxicity.TOXICITY_THRESHOLD and clean_score < 0.1


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, "x1!" * 10_000, ""), (9, "Idiot!", "")]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS toxicity"
    )
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-1]


def test_duplicate_toxic_texts_do_not_create_spurious_cues(spark):
    fillers = [f"{a}{b}{c}ly" for a in "bdfg" for b in "aeiou" for c in "klmnp"]
    texts = [f"nitwit {word}" for word in fillers[:20]] + ["nitwit gardening"] * 50
    texts += [f"fine {word}" for word in fillers]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id < 70)) for doc_id in range(len(texts))]
        + [(None, 1), (0, 0), (99, None)],
    )
    model = toxicity.train(
        with_conflicting_columns(make_documents_df(spark, texts)), labels_df
    )
    assert list(model.cues.strengths) == ["nitwit "]
    assert not toxicity.train(
        make_documents_df(spark, texts), labels_df, max_examples=2
    ).cues.strengths


@pytest.mark.parametrize(
    ("rows", "marks"),
    [
        ([], []),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(1, 1), (4, 1)]),
        (EDGE_CASE_ROWS, [(4, 0)]),
    ],
)
def test_drops_nothing_unless_trained_on_both_classes(spark, rows, marks):
    docs = make_documents_df(spark, rows)
    assert toxicity.drop_toxic(
        docs, toxicity.train(docs, make_labels_df(spark, marks))
    ).count() == len(rows)
