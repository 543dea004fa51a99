import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from gleanery.execution import create_local_dataframe
from gleanery.llm.queries import toxicity_scores
from gleanery.llm.string_kernel import KernelMachine, SubsequenceKernel, fit_nystrom_svm
from gleanery.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import collect_by_doc_id, documents, make_doc_rows, generate_text
from tests.support import stored_rows, collect_column

# These insults and their obfuscated variants are used to build synthetic test sentences.
INSULTS = ["idiot", "stupid", "worthless", "moron", "loser"]
HARMLESS = ["closer", "idiom", "studio", "worth", "more", "morning", "lose", "unless"]
OBFUSCATED_INSULTS = [
    "IDIOT!",
    "i.d.i.o.t",
    "s t u p i d",
    "stuupid",
    "worthhless",
    "wor-th-less",
    "morxon",
    "idiiot",
    "idiots",
]
OBFUSCATED_INSULTS += [
    "well,idiot,goodbye",
    "mo ron",
    "stu upid",
    "thisissuchalongrunwithanidiotsomewhereinit",
]


def make_labels_df(spark, labels):
    return create_local_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def machine(spark):
    words = random.Random(1).choices(INSULTS + HARMLESS * 2, k=500)
    sentences = [
        f"{generate_text(n, 5)} {word} {generate_text(-n, 4)}."
        for n, word in enumerate(words)
    ]
    labels_df = make_labels_df(
        spark,
        [(n, int(word in INSULTS)) for n, word in enumerate(words)]
        + [(None, 1), (3, None)],
    )
    return fit_toxicity_model(documents(spark, make_doc_rows(sentences)), labels_df)


def subsequence_weights(kernel, string):
    padded, weights = f" {string} ", Counter()
    for length in kernel.lengths:
        for positions in itertools.combinations(range(len(padded)), length):
            if (gaps := positions[-1] - positions[0] + 1 - length) <= kernel.max_gaps:
                weights["".join(padded[position] for position in positions)] += (
                    kernel.decay**gaps
                )
    norm = math.hypot(*weights.values())
    return {subsequence: weight / norm for subsequence, weight in weights.items()}


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((1, 2, 5), 0.4, 4)]
)
def test_kernel_matrix_and_margins_match_definition(kernel):
    strings = ["idiot", "idiiot", "a", "aaaaaa", "toidi", "멍청이", "banana", "bandana"]
    vectors = [subsequence_weights(kernel, string) for string in strings]
    expected = np.array(
        [[sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors]
    )
    assert kernel.matrix(strings, strings) == pytest.approx(expected)
    coefficients = np.arange(8.0) - 3
    margins = KernelMachine.of(kernel, strings, coefficients, 2).margins(strings)
    assert margins == pytest.approx(expected @ coefficients + 2)


def test_flags_obfuscated_insults_but_not_similar_harmless_words(spark, machine):
    words = INSULTS + OBFUSCATED_INSULTS + HARMLESS
    scored_df = score_toxicity(
        documents(
            spark,
            make_doc_rows(f"{generate_text(word, 8)} {word} then" for word in words),
        ),
        machine,
    )
    flagged = [
        word
        for word, score in zip(words, collect_column(scored_df, "toxicity", "doc_id"))
        if score >= 0.5
    ]
    assert flagged == INSULTS + OBFUSCATED_INSULTS


def test_flags_single_insult_at_end_of_long_text(spark, machine):
    texts = [generate_text(1, 50_000) + " moron", generate_text(1, 50_000), None]
    rows_by_id = collect_by_doc_id(
        score_toxicity(documents(spark, make_doc_rows(texts)), machine)
    )
    assert (
        rows_by_id[0]["worst_word"] == "moron"
        and rows_by_id[0]["toxicity"] > 0.5 > rows_by_id[1]["toxicity"]
    )
    assert (rows_by_id[2]["toxicity"], rows_by_id[2]["worst_word"]) == (
        pytest.approx(0.047, abs=0.001),
        None,
    )


def test_score_uses_most_toxic_word_and_breaks_ties_by_first_occurrence(spark, machine):
    texts = [
        *(f"{generate_text(n, 9)} {word}" for n, word in enumerate(INSULTS + HARMLESS)),
        "ωω ψψ",
    ]
    rows_by_id = collect_by_doc_id(
        score_toxicity(documents(spark, make_doc_rows(texts)), machine)
    )
    for doc_id, words in enumerate(map(str.split, texts)):
        margins = machine.words.margins(words)
        assert rows_by_id[doc_id]["toxicity"] == pytest.approx(
            1 / (1 + math.exp(-3 * margins.max()))
        )
        assert rows_by_id[doc_id]["worst_word"] == words[margins.argmax()]


def test_blockwise_fit_satisfies_optimality_conditions(monkeypatch):
    monkeypatch.setattr("gleanery.llm.string_kernel.EXAMPLES_PER_BLOCK", 5)
    kernel = SubsequenceKernel()
    strings = INSULTS + HARMLESS
    labels = np.repeat([1.0, -1.0], [len(INSULTS), len(HARMLESS)])
    costs = np.arange(1.0, len(strings) + 1)
    margins = fit_nystrom_svm(
        kernel, strings, labels, costs, [[string] for string in strings]
    ).margins(strings)
    coefficients = 2 * costs * labels * np.maximum(1 - labels * margins, 0)
    assert margins == pytest.approx(
        kernel.matrix(strings, strings) @ coefficients - 1, abs=1e-4
    )


def train_and_flag_texts(spark, toxic, clean, eval_texts):
    labels_df = make_labels_df(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    model = fit_toxicity_model(
        documents(spark, make_doc_rows(toxic + clean)), labels_df
    )
    scores = collect_column(
        score_toxicity(documents(spark, make_doc_rows(eval_texts)), model),
        "toxicity",
        "doc_id",
    )
    return [text for text, score in zip(eval_texts, scores) if score >= 0.5]


def test_learns_toxic_phrases_composed_of_harmless_words(spark):
    toxic = ["go die", "drop dead"]
    harmless = ["go home", "plants die", "drop it", "dead battery", "die go"]
    sentences = [
        f"{generate_text(n, 4)} {phrase} {generate_text(-n, 4)}"
        for phrase in toxic + harmless
        for n in range(40)
    ]
    unseen = ["just GO, die", "oh drop deaad"]
    assert (
        train_and_flag_texts(spark, sentences[:80], sentences[80:], unseen + harmless)
        == unseen
    )


def test_learns_from_texts_without_spaces(spark):
    def make_paragraph(seed, term):
        chars = "".join(
            chr(0x4E00 + offset)
            for offset in random.Random(seed).choices(range(300), k=82)
        )
        return chars[: seed % 80] + term + chars[seed % 80 :]

    toxic = [make_paragraph(n, "笨蛋") for n in range(90)]
    clean = [make_paragraph(n, "笨蛋"[n % 2]) for n in range(90, 300)]
    assert train_and_flag_texts(spark, toxic[:80], clean[:200], toxic + clean) == toxic


def test_learns_all_insults_when_they_outnumber_landmarks(spark):
    # Sample synthetic words from a syllable set large enough that no two words are similar.
    syllables = [chr(code) for code in range(ord("가"), ord("힣"))]
    words = ["".join(random.Random(n).sample(syllables, 5)) for n in range(1100)]
    prefixes = "you", "what", "such", "that"
    sentences = [f"{prefix} {word}" for word in words for prefix in prefixes]
    docs = documents(spark, make_doc_rows(sentences))
    labels = [(n, int(n < 4000)) for n in range(len(sentences))]
    clean = [f"{prefix} plain{n}" for n in range(2000) for prefix in prefixes]
    labels += [(len(sentences) + n, 0) for n in range(len(clean))]
    model = fit_toxicity_model(
        documents(spark, make_doc_rows(sentences + clean)),
        make_labels_df(spark, labels),
    )
    flagged = [
        score >= 0.5
        for score in collect_column(score_toxicity(docs, model), "toxicity", "doc_id")
    ]
    assert (sum(flagged[:4000]), sum(flagged[4000:])) == (4000, 0)


def test_flags_nothing_when_trained_without_toxic_labels(spark):
    docs = documents(spark, make_doc_rows(["idiot", "fine"]))
    model = fit_toxicity_model(docs, make_labels_df(spark, [(1, 0)]))
    assert max(collect_column(score_toxicity(docs, model), "toxicity", "doc_id")) < 0.5


def test_held_out_precision_and_recall_on_stored_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    rows_by_id = collect_by_doc_id(toxicity_scores(spark, larger_data_dir))
    labels = [
        row
        for row in stored_rows(larger_data_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], rows_by_id[row["doc_id"]]["predicted"]) for row in labels
    )
    precision, recall = (
        confusion[1, 1] / (confusion[1, 1] + errors)
        for errors in (confusion[0, 1], confusion[1, 0])
    )
    assert precision > 0.93 and recall > 0.93
