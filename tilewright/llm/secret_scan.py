"""Secret detection and redaction using regex rules and a pair of character-level Markov models.

One model is trained on random strings and one on ordinary identifiers. A token is flagged as a secret if it is far more
likely under the first. Scanning uses only row-level built-in expressions, so it needs no Python UDF or shuffle.
"""

import json
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.llm.expressions import let, prefix_sums
from tilewright.llm.sampling import hash_sample

TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII = 128
# Clip log ratios so that no single transition, however rare in the training data, dominates a token's score.
_MAX_TRANSITION_LOG_RATIO = 3.0


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that flags capture group ``group`` as a secret if it has at least ``min_length`` characters.

    The group must be at the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def _get_transition_indices(token: Column) -> Column:
    """Return the transition table index of each character bigram in an ASCII token."""
    codes = F.transform(F.split(token, ""), lambda character: F.ascii(character))
    return let(
        codes,
        lambda c: F.transform(
            F.slice(c, 2, F.size(c)), lambda code, i: c[i] * _ASCII + code
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio classifier for random-looking tokens.

    ``ratios[128 * a + b]`` is log P(b | a) for random strings minus log P(b | a) for ordinary identifiers. A token of
    ``min_length`` characters or more is random if its mean ratio per transition is at least ``min_mean_ratio``.
    """

    ratios: tuple[float, ...]
    min_length: int = 20
    min_mean_ratio: float = 0.6

    def mean_ratio(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition of an ASCII token."""
        ratio_table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        total = F.aggregate(
            _get_transition_indices(token),
            F.lit(0.0),
            lambda acc, idx: acc + ratio_table[idx],
        )
        return total / F.greatest(F.length(token) - 1, F.lit(1))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both first-order Markov models, with add-one smoothing, from ``(sample, is_random)`` rows.

    Rows with a null, and transitions with a character outside ``TOKEN_ALPHABET``, are ignored. If either class has no
    samples, the model never classifies a token as random.
    """
    matches = F.regexp_extract_all("sample", F.lit(f"{_TOKEN_CHARACTER}+"), 0)
    tokens = samples.filter("is_random IS NOT NULL").select(
        "is_random", F.explode(matches).alias("token")
    )
    transitions = tokens.select(
        "is_random", F.explode(_get_transition_indices(F.col("token"))).alias("step")
    )
    # Safe to collect: there are at most two rows per character pair in the alphabet.
    counts = {
        (row.is_random, row.step): row["count"]
        for row in transitions.groupBy("is_random", "step").count().collect()
    }
    ratios = [0.0] * _ASCII**2
    for prev_char in (
        TOKEN_ALPHABET if len({is_random for is_random, _ in counts}) == 2 else ""
    ):
        indices = [
            ord(prev_char) * _ASCII + ord(next_char) for next_char in TOKEN_ALPHABET
        ]
        random_counts, ordinary_counts = (
            [counts.get((is_random, idx), 0) + 1 for idx in indices]
            for is_random in (True, False)
        )
        for idx, n_random, n_ordinary in zip(indices, random_counts, ordinary_counts):
            ratio = math.log(n_random / sum(random_counts)) - math.log(
                n_ordinary / sum(ordinary_counts)
            )
            ratios[idx] = round(
                max(-_MAX_TRANSITION_LOG_RATIO, min(_MAX_TRANSITION_LOG_RATIO, ratio)),
                4,
            )
    return RandomnessModel(tuple(ratios))


def generate_random_strings(
    spark: SparkSession, n_per_encoding: int = 2000
) -> DataFrame:
    """Generate training samples for the random class: SHA-256 digests in encodings commonly used for keys."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    b64 = F.base64(F.unhex(digest))
    alnum = F.regexp_replace(b64, "[^A-Za-z0-9]", "")
    encodings = (
        digest,
        F.upper(digest),
        b64,
        F.translate(b64, "+/", "-_"),
        F.upper(alnum),
        F.lower(alnum),
    )
    return spark.range(n_per_encoding).select(
        F.explode(F.array(*encodings)).alias("sample"), F.lit(True).alias("is_random")
    )


def generate_ordinary_identifiers(docs: DataFrame, n_texts: int = 300) -> DataFrame:
    """Generate training samples for the ordinary class.

    Words from a hash sample of ``n_texts`` texts are joined in common identifier styles, such as snake_case.
    """
    texts = hash_sample(docs.select("text").dropna(), n_texts)
    phrases = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{0,23}(?: [a-z]{1,24}){0,2}(?![^\s.,])"), 0
    )
    words = F.lower("phrase")
    numeric_suffix = F.pmod(F.xxhash64("phrase"), F.lit(2100)).cast("string")
    styles = (
        F.translate(words, " ", ""),
        F.translate(words, " ", "_"),
        F.translate(words, " ", "-"),
        F.translate(words, " ", "/"),
        F.translate(F.initcap(words), " ", ""),
        F.translate(F.upper(words), " ", "_"),
        F.concat(F.translate(words, " ", "_"), F.lit("_"), numeric_suffix),
    )
    distinct_phrases = texts.select(F.explode(phrases).alias("phrase")).distinct()
    return distinct_phrases.select(
        F.explode(F.array(*styles)).alias("sample"), F.lit(False).alias("is_random")
    )


def fit_to_corpus(docs: DataFrame, n_texts: int = 300) -> RandomnessModel:
    """Fit a model to an unlabelled corpus, using its words as negatives and generated random strings as positives."""
    return fit_randomness_model(
        generate_random_strings(docs.sparkSession).unionByName(
            generate_ordinary_identifiers(docs, n_texts)
        )
    )


def _find_rule_spans(
    text: Column,
    rule: SecretRule,
    precedence: int,
    is_secret: Callable[[Column], Column],
) -> Column:
    """Return the spans of a rule's leftmost non-overlapping matches whose capture group satisfies ``is_secret``."""

    def extract_secret(match: Column) -> Column:
        return (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )

    def evaluate_match(match: Column) -> Column:
        lengths = F.length(match).alias("length"), F.length(
            extract_secret(match)
        ).alias("secret_length")
        return F.struct(*lengths, is_secret(extract_secret(match)).alias("passes"))

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - match["length"]).alias("start"),
            F.lit(precedence).alias("precedence"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            (end - match["secret_length"]).alias("secret_start"),
        )
        return F.when(match["passes"], span)

    def locate_matches(matches: Column) -> Column:
        # End offsets are prefix sums of gap and match lengths. Only evaluated for the few texts that contain a secret.
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + match["length"]
            )
        )
        spans = F.array_compact(F.zip_with(matches, ends, build_span))
        return F.when(
            F.exists(matches, lambda match: match["passes"]), spans
        ).otherwise(F.array())

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), 0), evaluate_match),
        locate_matches,
    )


def _has_min_length(min_length: int) -> Callable[[Column], Column]:
    return lambda secret: F.length(secret) >= min_length


def _drop_covered_spans(spans: Column) -> Column:
    """Drop redundant ``random`` spans that are contained in the preceding span. ``spans`` must be sorted."""
    return F.filter(
        spans,
        lambda s, i: (s["kind"] != RANDOM_KIND)
        | (i == 0)
        | (F.get(spans, i - 1)["end"] < s["end"]),
    )


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return all secrets in a text as ``(kind, start, end, secret_start)`` structs, by start and then rule precedence.

    Offsets are zero-based code point indices, and ``end`` is exclusive. A span covers the whole match; the secret
    itself begins at ``secret_start``. The model only adds spans, of kind ``random``. A null or empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    base_spans = [
        _find_rule_spans(text, rule, i, _has_min_length(rule.min_length))
        for i, rule in enumerate(BASE_RULES)
    ]
    token_rule = SecretRule(
        RANDOM_KIND, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}"
    )

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.mean_ratio(token) >= model.min_mean_ratio
        )

    spans = let(
        F.sort_array(
            F.concat(
                *base_spans,
                _find_rule_spans(text, token_rule, len(base_spans), is_random),
            )
        ),
        _drop_covered_spans,
    )
    return F.transform(
        spans,
        lambda s: F.struct(
            *(s[n].alias(n) for n in ("kind", "start", "end", "secret_start"))
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping secrets in the text with a single ``mask``."""
    starts = F.sort_array(spans["secret_start"])
    ends = F.sort_array(spans["end"])
    # With starts and ends sorted independently, the gap between the i-th end and the next start overlaps no secret.
    gaps = F.arrays_zip(
        F.array_prepend(ends, 0).alias("start"),
        F.array_append(starts, F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_gaps(chars: Column) -> Column:
        return F.transform(
            valid_gaps,
            lambda g: F.array_join(
                F.slice(chars, g["start"] + 1, g["end"] - g["start"]), ""
            ),
        )

    return F.array_join(let(F.split(text, ""), extract_gaps), mask)


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace every secret in the ``text`` column with ``mask``, regardless of text length.

    All rows are preserved, including duplicates. Other columns, and clean, empty or null texts, are unchanged.
    """
    text = F.col("text")
    redacted = let(
        find_secret_spans(text, model),
        lambda s: F.when(F.size(s) > 0, _mask_spans(text, s, mask)).otherwise(text),
    )
    return docs.withColumn("text", redacted)
