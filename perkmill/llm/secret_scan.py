"""Secret detection: high-recall regexes, followed by a random forest to filter false positives.

Regexes alone flag every checksum, identifier and placeholder. The classifier is trained on labelled
findings to separate these from secrets (after Saha et al., "Secrets in Source Code", 2020). Its
features include a candidate's length, character class transitions, dictionary coverage, path terms
and surrounding words. Scanning requires no shuffle.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.documents import document_key, or_empty, join_decisions
from perkmill.operators.rows import with_computed
from perkmill.sources.scratch import materialize, materialize_and_measure

CONTEXT_CHARS = 40

# Common words in placeholders and identifiers, added to the dictionary alongside corpus words.
CODE_WORDS = tuple(
    "access api auth change client config default dummy env example fake get here insert key name "
    "password placeholder redacted replace sample secret test token user value your".split()
)

# Matches a private key block, URL password, value assigned to a sensitive name, or any long token.
# Quoted values match up to the closing quote so that they are fully redacted.
_CANDIDATE = re.compile(
    r"""(-----BEGIN[A-Z ]{1,20}PRIVATE[ ]KEY(?:[ ]BLOCK)?-----
        (?:\r?\n[A-Z][\w-]*+:[ ][^\r\n]*+)*+ [\w+/=\s\\]*+ (?:-----END[A-Z ]{1,30}-----)?)
    | ://[^\s:/@]{0,64}:([^\s/@]{3,}+)@
    | (?<![\w+/-]) (?:
        (?=[\w-]{3,64}+["']?[ \t]*+[:=])
        [\w-]*?(?i:key|token|secret|passw|pwd|credential|auth)[\w-]*+["']?
        [ \t]*+(?::=|[:=]>?)[ \t]*+["']? (?:(?i:bearer|basic)[ ])?+
        ((?<=")[^\s"]{6,}+(?=") | (?<=')[^\s']{6,}+(?=') | [^\s"',;]{6,}+)
        | ([\w+/-]{16,}+(?:\.[\w-]{10,}+)*+={0,2})
    )""",
    re.VERBOSE | re.ASCII,
)
_CANDIDATE_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, path string, before string, value string, "
    "after string"
)
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase, 0),
    **dict.fromkeys(string.ascii_uppercase, 1),
    **dict.fromkeys(string.digits, 2),
}
_OTHER_CHAR_CLASS = 3
_CHAR_CLASS_PAIRS = list(itertools.product(range(4), repeat=2))
_N_SHAPE_FEATURES = 4 + len(_CHAR_CLASS_PAIRS)


def frequent_words(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the top ``size`` lowercased words of 3 to 15 Latin letters by document frequency."""
    pattern = F.lit(r"(?<![a-z0-9])[a-z]{3,15}+(?![a-z0-9])")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), pattern, 0))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    counts = materialize(counts)
    # A limit alone would fetch ``size`` words from every task. Derive a frequency cutoff from
    # the small histogram of counts first, so the limit only has to trim ties at the cutoff.
    histogram = counts.groupBy("count").agg(F.count("*").alias("n"))
    histogram = histogram.selectExpr(
        "count", "sum(n) over (order by count desc) - n as n_above"
    )
    min_count = histogram.filter(F.col("n_above") < size).agg(F.min("count")).first()[0]
    top_words = counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    return [row.word for row in top_words.take(size)]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets from the full texts, for manual review or classification.

    Columns: ``doc_id, text_hash, start`` (zero-based code point offset), ``path``, the ``value``,
    and the context ``before`` and ``after`` it. Candidates within a text never overlap.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_texts = enumerate(batch["text"])
            matches = (
                (i, *match)
                for i, text in indexed_texts
                for match in _iter_matches(text.as_py())
            )
            while chunk := list(itertools.islice(matches, 10_000)):
                row_indices, starts, *texts = zip(*chunk)
                ids, hashes, paths = (
                    batch.drop_columns("text").take(list(row_indices)).columns
                )
                columns = [
                    ids,
                    hashes,
                    pa.array(starts, pa.int32()),
                    paths,
                    *map(pa.array, texts),
                ]
                yield pa.record_batch(
                    columns,
                    [field.split()[0] for field in _CANDIDATE_SCHEMA.split(",")],
                )

    return docs.select(
        F.col("doc_id").cast("bigint"),
        document_key()["text_hash"].alias("text_hash"),
        F.col(path_col).cast("string").alias("path"),
        or_empty(F.make_valid_utf8("text")).alias("text"),
    ).mapInArrow(scan_batches, _CANDIDATE_SCHEMA)


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest pipeline and the dictionary used to compute its features."""

    dictionary: tuple[str, ...]
    model: PipelineModel

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        words: Sequence[str] = (),
        max_findings: int = 20_000,
        n_trees: int = 40,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on labelled candidates with ``path, before, value, after`` and ``is_secret``.

        Samples at most ``max_findings`` distinct rows by hash. Unlabelled rows are skipped, and
        both classes must be present. ``words`` may come from ``frequent_words``.
        """
        dictionary = tuple(sorted({*CODE_WORDS, *filter(None, words)}))
        columns = ["path", "before", "value", "after", "is_secret"]
        labelled = findings.filter("is_secret is not null").select(columns).distinct()
        labelled, n_labelled = materialize_and_measure(labelled, F.count("*"))
        sample_key = F.pmod(F.xxhash64(F.lit(seed), *columns), max(n_labelled, 1))
        eligible = labelled.filter(sample_key < max_findings).orderBy(
            sample_key, *columns
        )
        sample = materialize(eligible.limit(max_findings))
        examples = _with_features(sample, dictionary).selectExpr(
            "*", "double(is_secret) as label"
        )
        examples, has_both_classes = materialize_and_measure(
            examples, F.max("label") - F.min("label")
        )
        if not has_both_classes:
            raise ValueError("Training needs both true and false findings")

        vocab_sizes = {"neighbours": 96, "path_words": 32}
        stages = [
            CountVectorizer(
                inputCol=name, outputCol=f"has_{name}", vocabSize=size, binary=True
            )
            for name, size in vocab_sizes.items()
        ]
        feature_cols = ["shape", *(stage.getOutputCol() for stage in stages)]
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=12,
            featureSubsetStrategy="0.3",
            maxMemoryInMB=64,
            seed=seed,
        )
        stages += [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            classifier,
        ]
        # Copying drops the training summary, which holds the session and can't be sent to executors.
        return cls(
            dictionary,
            Pipeline(stages=stages).fit(_vectorize_features(examples)).copy(),
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the ``probability`` that each row from ``find_candidates`` is a secret."""
        scored = self.model.transform(
            _vectorize_features(_with_features(candidates, self.dictionary))
        )
        scored = with_computed(
            scored, "probability", vector_to_array(F.col("probability"))[1]
        )
        return scored.select(*candidates.columns, "probability")

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return findings as ``doc_id, start, length, probability, secret_sha256, text_hash``.

        Secret values are omitted to avoid leaking them in the report. Null and empty texts have no
        findings, long texts are scanned in full, a null path is treated as empty, and ``threshold``
        is inclusive. Duplicate rows and rows with a null id are reported like any others. Empty
        input produces no rows, and other columns are ignored.
        """
        findings = self.score(find_candidates(docs, path_col)).filter(
            F.col("probability") >= threshold
        )
        return findings.selectExpr(
            "doc_id",
            "start",
            "length(value) as length",
            "probability",
            "sha2(value, 256) as secret_sha256",
            "text_hash",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and dictionary to a new folder."""
        self.model.save(f"{folder}/forest")
        words = spark.range(0, 1, 1, 1).select(F.lit("\n".join(self.dictionary)))
        words.write.text(f"{folder}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SecretScanner:
        words = sorted(
            row.value for row in spark.read.text(f"{folder}/dictionary").collect()
        )
        return cls(tuple(words), PipelineModel.load(f"{folder}/forest"))


def redact(docs: DataFrame, findings: DataFrame, marker: str = "<SECRET>") -> DataFrame:
    """Replace each scan finding in ``text`` with ``marker``, preserving all rows and columns."""

    @F.arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        def redact_text(text: str, text_spans: list[list[int]]) -> str:
            offsets = [0, *itertools.chain(*text_spans), len(text)]
            return marker.join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )

        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text_spans and redact_text(text, text_spans)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    spans = F.sort_array(F.collect_set(F.expr("array(start, start + length)"))).alias(
        "spans"
    )
    spans_by_doc = findings.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        spans
    )
    join_key = document_key().cast(spans_by_doc.schema["key"].dataType)
    joined = join_decisions(docs, join_key, spans_by_doc, "left")
    text_to_redact = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("doc.text"))
    text = F.coalesce(redact_spans(text_to_redact, "spans"), "doc.text")
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _iter_matches(text: str) -> Iterator[tuple[int, str, str, str]]:
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        yield start, before, text[start:end], text[end : end + CONTEXT_CHARS]


def _shape_features(value: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Compute length, entropy, dictionary coverage, and run and character class transition rates."""
    n = max(len(value), 1)
    entropy = (
        -sum([count * math.log2(count / n) for count in Counter(value).values()]) / n
    )
    n_covered = sum([length for _, length in automaton.iter_long(value.lower())])
    char_classes = [
        _CHAR_CLASSES.get(character, _OTHER_CHAR_CLASS) for character in value
    ]
    transitions = Counter(itertools.pairwise(char_classes))
    # Placeholders tend to contain runs of repeated or ascending characters.
    n_runs = sum([0 <= b - a <= 1 for a, b in itertools.pairwise(map(ord, value))])
    return [
        n,
        entropy,
        n_covered / n,
        n_runs / n,
        *[transitions.get(pair, 0) / n for pair in _CHAR_CLASS_PAIRS],
    ]


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_shape_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            automaton.add_word(word)
        automaton.make_automaton()
        for values in batches:
            yield pa.array(
                [_shape_features(v, automaton) for v in values.to_pylist()],
                pa.list_(pa.float64()),
            )

    def extract_terms(text_col: str) -> Column:
        terms = F.regexp_extract_all(
            or_empty(text_col), F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+|[=:@]"), 0
        )
        return F.transform(terms, lambda term: F.lower(term))

    before = F.slice(F.reverse(extract_terms("before")), 1, 4)
    after = F.transform(
        F.slice(extract_terms("after"), 1, 2), lambda term: F.concat(F.lit(">"), term)
    )
    # CountVectorizer cannot handle an empty vocabulary, so always include an empty-string term.
    sentinel = F.array(F.lit(""))
    return candidates.withColumns(
        {
            "shape": compute_shape_features(or_empty("value")),
            "neighbours": F.concat(before, after, sentinel),
            "path_words": F.concat(extract_terms("path"), sentinel),
        }
    )


def _vectorize_features(features: DataFrame) -> DataFrame:
    """Convert ``shape`` to a vector, with a size hint so the assembler runs no job to infer it."""
    vectors = features.withColumn("shape", array_to_vector(F.col("shape")))
    size_hint = VectorSizeHint(
        inputCol="shape", size=_N_SHAPE_FEATURES, handleInvalid="optimistic"
    )
    return size_hint.transform(vectors)
