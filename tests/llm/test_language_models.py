import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from rowtide.llm import queries
from rowtide.llm.ppm import ALPHABET_SIZE, END, START, compute_ppm_scores, train_ppm
from rowtide.llm.unigram import train_unigram, compute_unigram_scores
from tests.helpers import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
)


class ReferencePpm:
    """Textbook prediction by partial matching (PPM) with per-context escapes and symbol exclusion."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        for (context, symbol), count in Counter(
            e for t in texts for e in self.events(t)
        ).items():
            for start in range(order + 1):
                self.seen[context[start:]][symbol] += count
        self.probability = cache(self.probability)

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            bytes([START] * self.order)
            + " ".join(split_words(text)).encode()
            + bytes([END])
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            if counts := self.seen.get(context[start:]):
                total = sum(n for s, n in counts.items() if s not in excluded) + len(
                    counts
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def reference_tokenize(text: str | None) -> list:
    return [*split_words(text), None]


def expected_unigram_score(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"ra", b"xa", b"xx"):
        assert sum(
            model.probability(context, s) for s in range(ALPHABET_SIZE)
        ) == pytest.approx(1)


def test_scores_corpus_with_models_fit_on_training_split(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(data_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    counts = Counter(t for text in train_texts for t in reference_tokenize(text))
    model = ReferencePpm(train_texts, 4)
    actual = collect_by_id(queries.language_model_scores(spark, data_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_score(
            texts[doc_id], counts
        )
        assert row.score == pytest.approx(model.score(texts[doc_id]), rel=1e-9)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "w" * 50,
    *(generate_text(n, 200) for n in range(20)),
]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "w" * 50,
    "zq\x01 unseen",
    generate_text(99, 30_000),
    "kalo xx",
    "kalo xx",
    "mi ter",
]
SCORING_DOC_IDS = [*range(12), 12, 12, None]


@pytest.mark.parametrize("order, broadcast_limit", [(0, 10**6), (3, 200), (6, 1)])
def test_ppm_scores_match_reference_across_broadcast_limits(
    spark, order, broadcast_limit
):
    model = train_ppm(make_documents_df(spark, TRAINING_TEXTS), order)
    reference = ReferencePpm(TRAINING_TEXTS, order)
    actual = collect_by_id(
        compute_ppm_scores(
            make_documents_df(spark, SCORING_TEXTS, SCORING_DOC_IDS),
            model,
            broadcast_limit,
        )
    )
    for doc_id, text in zip(SCORING_DOC_IDS, SCORING_TEXTS, strict=True):
        assert actual[doc_id].n_symbols == len(reference.events(text))
        assert actual[doc_id].score == pytest.approx(reference.score(text), rel=1e-9)
    assert actual[11].bits_per_symbol < 4.5 < actual[10].bits_per_symbol


@pytest.mark.parametrize("broadcast_limit", [1, 2000, 10**6])
def test_unigram_scores_match_reference_across_broadcast_limits(spark, broadcast_limit):
    model = train_unigram(make_documents_df(spark, TRAINING_TEXTS))
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    actual = collect_by_id(
        compute_unigram_scores(
            make_documents_df(spark, SCORING_TEXTS, SCORING_DOC_IDS),
            model,
            broadcast_limit,
        )
    )
    for doc_id, text in zip(SCORING_DOC_IDS, SCORING_TEXTS, strict=True):
        assert actual[doc_id][2:] == expected_unigram_score(text, counts)


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, ["ab"])
    empty_ppm = train_ppm(empty_df)
    empty_unigram = train_unigram(empty_df)
    assert compute_ppm_scores(
        docs_df, empty_ppm
    ).first().bits_per_symbol == pytest.approx(8)
    assert compute_unigram_scores(docs_df, empty_unigram).first()[2:] == (2, 0, 0)
    assert (
        compute_ppm_scores(empty_df, empty_ppm).isEmpty()
        and compute_unigram_scores(empty_df, empty_unigram).isEmpty()
    )
