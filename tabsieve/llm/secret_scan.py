"""Credential detection in text using only Spark SQL.

A broad regex extracts candidates: long tokens, assigned values, passwords in URLs and private keys. Most are
false positives, such as long words, checksums, IDs and placeholders. A random forest trained on labelled findings
filters these out based on length, character transitions, dictionary coverage, document path and surrounding
words. The fitted trees are compiled into a single SQL expression that is evaluated per row, so a scan needs no
shuffle and no Python on the executors.
"""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from tabsieve.llm.expressions import let, matched_length
from tabsieve.llm.tables import materialise
from tabsieve.operators.frames import bounded_sample

MAX_TRAINING_FINDINGS = 100_000
THRESHOLD = 0.5
REDACTED = "[SECRET]"

_PRIVATE_KEY_MARKER_PATTERN = "[A-Z ]{0,24}PRIVATE KEY-----"
_CANDIDATE_PATTERN = r"(?<!\w)(?:{})".format(
    "|".join(
        [
            rf"-----BEGIN {_PRIVATE_KEY_MARKER_PATTERN}(?:\s*+[\w+/=]{{20,}}+)*+(?:[\w+/=\s]{{0,24}}-----END {_PRIVATE_KEY_MARKER_PATTERN})?",
            r"(?<=[=:] ?[\x22\x27])[^\s\x22\x27]{6,}+",
            r"(?<=:)[^\s:@/\x22\x27]{4,}+(?=@)",
            r"(?<=[=:] ?)[^\s\x22\x27,;&/=-][^\s\x22\x27,;&]{5,}+",
            r"[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+(?:==?(?![\w\x22\x27]))?",
        ]
    )
)
_CONTEXT_CHARS = 40

# Words that are common in English and in code identifiers.
_DICTIONARY = """
    about access account admin after and api app application auth base before build button cache call change class
    client code config connection content context control create current data default delete demo description dev
    document dummy element enter env error event example factory fake field file for form format from function get
    handler here home http image index info input insert interface internal item key length lib list load local
    main manager message method model module name new node not null number object option page param pass password
    path place holder private process project property provider public read redacted replace request resource
    response result sample secret server service session set share source src state static store string system
    table test text the this time token type update user util value version view with word work write your
""".split()
_DICTIONARY_WORD_PATTERN = "|".join(sorted(_DICTIONARY, key=len, reverse=True))

# Token prefixes of widely used services.
_ISSUER_PREFIX_PATTERN = r"A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|SG\.|eyJ|-----BEGIN"


def _match_ratio_sql(pattern: str, text_sql: str = "found.candidate") -> str:
    return f"{matched_length(text_sql, pattern)} / length(found.candidate)"


_FEATURES = {
    "length": "length(found.candidate)",
    "transitions": "regexp_count(found.candidate, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') / length(found.candidate)",
    "digits": _match_ratio_sql("[0-9]+"),
    "capitals": _match_ratio_sql("[A-Z]+"),
    "signs": _match_ratio_sql("[^a-zA-Z0-9]+"),
    "repeats": _match_ratio_sql(r"(.)\1{2,}+"),
    "dictionary_coverage": _match_ratio_sql(
        _DICTIONARY_WORD_PATTERN, "lower(found.candidate)"
    ),
    "issuer_prefix": f"found.candidate RLIKE r'^(?:{_ISSUER_PREFIX_PATTERN})'",
    "reference": r"found.candidate RLIKE r'^[$<%{]|\(|\[|^https?:'",
    "path_of_example": "found.path RLIKE '(?i)test|example|sample|fixture|docs?/|readme|lock'",
    "path_of_settings": "found.path RLIKE '(?i)env|config|setting|credential|secret|deploy'",
    "secret_name_before": r"""found.before RLIKE
        r'(?i)(?:token|secret|key|passw(?:or)?d|pass|pwd|credentials?|auth|bearer)(?: is)?\W{1,6}$|//[^/ ]+:$'""",
    "harmless_name_before": r"""found.before RLIKE
        r'(?i)(?:sha\d*|md5|hash|checksum|digest|commit|revision|etag|integrity|id|version|name|url)\W{1,6}$'""",
    "assigned": r"found.before RLIKE r'[=:] ?[\x22\x27]?$'",
    "host_after": "found.after LIKE '@%'",
}
_FEATURE_ARRAY = f"array({', '.join(f'coalesce(double({feature}), 0D)' for feature in _FEATURES.values())})"

# Group size for the two-level prefix sum of offsets, which keeps texts with many candidates cheap to scan.
_GROUP_SIZE = 256


@dataclass(frozen=True)
class SecretForest:
    """Random forest in which each tree is a SQL expression that predicts 0 or 1 from a ``features`` array."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        trees: int = 25,
        max_depth: int = 8,
        seed: int = 8,
        max_findings: int = MAX_TRAINING_FINDINGS,
    ) -> Self:
        """Train on findings from ``scan``, one per row, each with a boolean ``is_secret`` label.

        Samples at most ``max_findings`` rows by hash and skips rows without a label or a candidate. If all labels
        are true or no rows remain, the model flags every candidate. If all labels are false, it flags none.
        """
        valid_df = findings.filter("is_secret IS NOT NULL AND candidate <> ''")
        examples = valid_df.selectExpr(
            "struct(candidate, before, after, path) AS found",
            "double(is_secret) AS label",
        )
        examples = materialise(examples, "findings")
        row_count, secret_count = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if secret_count in (row_count, 0):
            return cls(("1" if secret_count == row_count else "0",))
        # The sample is a single sorted partition, so the forest's random sampling depends only on the seed.
        sample_df = bounded_sample(
            examples, xxhash64("found", "label"), max_findings, row_count
        )
        train_df = materialise(
            sample_df.select(
                "label", array_to_vector(expr(_FEATURE_ARRAY)).alias("features")
            ),
            "features",
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="0.4"
        )
        return cls(
            tuple(
                _tree_to_sql(tree.toDebugString)
                for tree in classifier.fit(train_df).trees
            )
        )

    def scan(self, docs: DataFrame, path: Column | str = "source") -> DataFrame:
        """Add or replace ``findings`` with all candidates in the full ``text``, in order of occurrence.

        Each finding has the ``candidate``, the context ``before`` and ``after`` it, the ``path``, a zero-based
        ``start`` offset in code points, and a ``score``: the fraction of trees that classify it as a secret.
        Null or empty text has no findings, and a null path matches no path features. Rows are scanned
        independently, including duplicates, and other columns are preserved. Empty input gives empty output.
        """
        findings_sql = _with_start_offsets(
            f"transform(candidates, found -> struct(found, {self._score()} AS score))"
        )
        return _with_candidate_result(docs, path, "findings", findings_sql, "array()")

    def redact(
        self,
        docs: DataFrame,
        path: Column | str = "source",
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Redact every candidate in ``text`` that scores at least ``threshold``. Null text stays null."""
        replacement_sql = (
            f"if({self._score()} >= {threshold}, '{REDACTED}', found.candidate)"
        )
        redacted_sql = f"gaps[0] || array_join(transform(candidates, (found, i) -> {replacement_sql} || gaps[i + 1]), '')"
        return _with_candidate_result(docs, path, "text", redacted_sql, "doc.text")

    def _score(self) -> str:
        return let(
            "features",
            _FEATURE_ARRAY,
            f"double({' + '.join(self.trees)}) / {len(self.trees)}",
        )


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Add or replace ``findings`` with the same candidates as ``scan``, without ``start`` and ``score``."""
    return _with_candidate_result(docs, path, "findings", "candidates", "array()")


def _with_candidate_result(
    docs: DataFrame,
    path: Column | str,
    output_col: str,
    result_sql: str,
    default_sql: str,
) -> DataFrame:
    """Set ``output_col`` to ``result_sql``, or to ``default_sql`` if the text has no candidates.

    ``result_sql`` can reference ``candidates`` and ``gaps``, the text segments around them.
    """
    # Include the previous match in the context: a long variable name is itself a candidate.
    candidates_sql = f"""transform(matches, (candidate, i) -> named_struct(
        'candidate', candidate,
        'before', right(coalesce(get(matches, i - 1), '') || gaps[i], {_CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {_CONTEXT_CHARS}),
        'path', doc.path))"""
    on_match_sql = let(
        "gaps",
        f"split(doc.text, r'{_CANDIDATE_PATTERN}')",
        let("candidates", candidates_sql, result_sql),
    )
    matches_sql = f"regexp_extract_all(doc.text, r'{_CANDIDATE_PATTERN}', 0)"
    output_sql = let(
        "doc",
        output_col,
        let(
            "matches",
            matches_sql,
            f"if(size(matches) > 0, {on_match_sql}, {default_sql})",
        ),
    )
    # Stage the inputs in the output column to avoid overwriting any of the caller's other columns.
    path = col(path) if isinstance(path, str) else path
    inputs = struct(
        col("text").cast("string").alias("text"), path.cast("string").alias("path")
    )
    return docs.withColumn(output_col, inputs).withColumn(output_col, expr(output_sql))


def _with_start_offsets(scored_sql: str) -> str:
    """Build SQL that flattens structs of ``found`` and ``score`` and adds each candidate's start offset."""

    def sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0L, (so_far, one) -> so_far + one)"

    strides_sql = (
        "transform(matches, (candidate, i) -> length(gaps[i]) + length(candidate))"
    )
    group_sums_sql = f"transform(sequence(1, size(strides), {_GROUP_SIZE}), first -> {sum_sql(f'slice(strides, first, {_GROUP_SIZE})')})"
    group_offset_sql = sum_sql(f"slice(groups, 1, int(i DIV {_GROUP_SIZE}))")
    offset_in_group_sql = sum_sql(
        f"transform(sequence(i - i % {_GROUP_SIZE}, i), earlier -> strides[earlier])"
    )
    findings_sql = f"""transform({scored_sql}, (one, i) -> named_struct(
        'candidate', one.found.candidate,
        'before', one.found.before,
        'after', one.found.after,
        'path', one.found.path,
        'start', {group_offset_sql} + {offset_in_group_sql} - length(one.found.candidate),
        'score', one.score))"""
    return let("strides", strides_sql, let("groups", group_sums_sql, findings_sql))


def _tree_to_sql(debug_string: str) -> str:
    """Convert a tree's debug string, which lists nodes depth first, to nested SQL conditionals."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)

    def parse_subtree() -> str:
        feature, threshold, prediction = next(nodes).groups()
        return (
            prediction
            or f"if(features[{feature}] <= {threshold}D, {parse_subtree()}, {parse_subtree()})"
        )

    return parse_subtree()
