"""Document toxicity scoring based on the clauses matched by the toxicity grammar."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerspark.llm import toxicity_grammar as grammar
from ledgerspark.llm.documents import with_struct_fields
from ledgerspark.llm.tasks import make_batch_udf, broadcast_model

THRESHOLD = 0.5

TOKEN_PATTERN = regex.compile(r"""[\p{L}\p{M}]+(?:'\p{L}+)?|["“”«»,:]""")
_CLAUSE_END = regex.compile(r"[.!?;\n]|\Z")
_CLAUSE_START = regex.compile(r"[.!?;\n]|\A", regex.REVERSE)
_STEM_LENGTHS = range(4, 9)


def get_lexicon_terms(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word and its stems suffixed with ``*``."""
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def plain(text: str | None) -> str:
    """Normalize text for tokenization by lowercasing it and replacing curly apostrophes."""
    return (text or "").lower().replace("’", "'")


def build_score_features(weight: float, num_chars: int) -> tuple[float, float, float]:
    """Return the intercept, log1p of clause weight and log1p of weight per 1,000 characters."""
    return 1.0, math.log1p(weight), math.log1p(1000 * weight / max(num_chars, 1000))


def _default_insults() -> dict[str, float]:
    return {
        word: weight
        for weight, words in grammar.INSULTS.items()
        for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for grammar-based toxicity scoring. The defaults work on English without training.

    Attributes:
        insults: Word or ``stem*`` -> probability that one occurrence makes a text toxic.
        coefficients: Logistic regression coefficients for ``build_score_features``.
        cues: Word class -> space-separated cue words.
    """

    insults: Mapping[str, float] = field(default_factory=_default_insults)
    coefficients: tuple[float, ...] = (-4.0, 4.0, 3.0)
    cues: Mapping[str, str] = field(default_factory=grammar.CUES.copy)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the number of matched ``clauses`` and their total ``weight``.

    Scoring uses the full text and no other columns. Null and empty texts get the same score as
    texts with no matches. Rows are scored independently, without a shuffle.
    """
    return with_struct_fields(docs, _toxicity_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    return docs.filter(_toxicity_column(docs.sparkSession, model)["score"] < threshold)


def _toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    scorer = broadcast_model(spark, ClauseScorer(model))
    return make_batch_udf(
        lambda texts: [scorer.value.score(text) for text in texts.to_pylist()],
        "struct<score double, clauses int, weight double>",
    )("text")


class ClauseScorer:
    """Applies the grammar to clauses that contain an insult or a violence cue."""

    def __init__(self, model: ToxicityModel) -> None:
        self.insults = dict(model.insults)
        self.coefficients = model.coefficients
        self.classes = {
            word: word_class
            for word_class, words in model.cues.items()
            for word in words.split()
        }
        self.grammar = grammar.build_toxicity_grammar()
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*self.insults, *model.cues[grammar.VIOLENCE].split()):
            self.triggers.add_word(term.rstrip("*"))
        self.triggers.make_automaton()

    def score(self, text: str | None) -> tuple[float, int, float]:
        """Return the toxicity score, the number of matched clauses and their total weight."""
        weights = [
            self.clause_weight(clause) for clause in self._suspect_clauses(plain(text))
        ]
        logit = math.sumprod(
            self.coefficients, build_score_features(sum(weights), len(text or ""))
        )
        return (
            (1 + math.tanh(logit / 2)) / 2,
            sum(weight > 0 for weight in weights),
            sum(weights),
        )

    def clause_weight(self, clause: str) -> float:
        """Return the weight that the grammar assigns to a lowercase clause."""
        return self.grammar.weight(map(self._readings, TOKEN_PATTERN.findall(clause)))

    def _readings(self, token: str) -> list[tuple[str, float]]:
        non_toxic_prob = math.prod(
            1 - self.insults.get(term, 0.0) for term in get_lexicon_terms(token)
        )
        default_tag = (self.classes.get(token, grammar.WORD), 1.0)
        return (
            [default_tag, (grammar.INSULT, 1 - non_toxic_prob)]
            if non_toxic_prob < 1
            else [default_tag]
        )

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        """Yield clauses where a word starts with a trigger. Only these can match the grammar."""
        clause_end = 0
        for last_idx, length in self.triggers.iter(text):
            first_idx = last_idx + 1 - length
            if (
                first_idx >= clause_end
                and not text[first_idx - 1 : first_idx].isalpha()
            ):
                clause_end = _CLAUSE_END.search(text, last_idx).start()
                yield text[_CLAUSE_START.search(text, 0, first_idx).end() : clause_end]
