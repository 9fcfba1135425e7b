"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings are available.

No value is a real secret: each is derived from a hash of its row number and formatted as a credential or a
harmless lookalike. The values are embedded in realistic lines, and candidates are then extracted with the
scanner's own pattern.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, contains, inline_outer, isnotnull

from tabsieve.llm.secret_scan import find_candidates

DEFAULT_SYNTHETIC_LINES = 6000


def _random_int(salt: str, low: int, high: int) -> str:
    return f"int({low} + pmod(xxhash64(id, '{salt}'), {high - low + 1}))"


def _random_choice(salt: str, *expressions: str) -> str:
    return f"elt({_random_int(salt, 1, len(expressions))}, {', '.join(expressions)})"


def _random_literal(salt: str, choices: str, separator: str = " ") -> str:
    return _random_choice(salt, *(f"'{choice}'" for choice in choices.split(separator)))


def _random_hex(length: int | str) -> str:
    return f"left(sha2(string(id), 512), {length})"


def _random_base64(length: int | str) -> str:
    return f"left(base64(unhex(sha2(string(id), 384))), {length})"


def _random_alphanumeric(length: int | str) -> str:
    return f"translate({_random_base64(length)}, '+/', 'xY')"


_NOUNS = "user request handler service config value manager session default client content resource factory index"
_NOUN_SEQUENCE = ", ".join(_random_literal(f"noun{i}", _NOUNS) for i in range(4))
_PROSE_WORD = f"translate({_random_hex(_random_int('letters', 6, 30))}, '0123456789', 'nortsliuhm')"
_DIGEST = _random_hex(_random_choice("digest", "32", "40", "64"))
_UUID = f"regexp_replace({_random_hex(32)}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.*)', '$1-$2-$3-$4-$5')"

_ISSUED_TOKEN = _random_choice(
    "issuer",
    f"'AKIA' || upper({_random_alphanumeric(16)})",
    f"{_random_literal('prefix', 'ghp_ gho_ glpat- sk_live_ sk- npm_ hf_ AIza')} || {_random_alphanumeric(_random_int('size', 20, 48))}",
    f"{_random_literal('prefix', 'ghp_ sk_live_ sk-')} || {_random_hex(_random_int('size', 24, 48))}",
    f"'xoxb-' || {_random_int('team', 10**8, 10**9)} || '-' || {_random_alphanumeric(24)}",
    f"'eyJ' || {_random_alphanumeric(33)} || '.eyJ' || reverse({_random_alphanumeric(60)}) || '.' || {_random_hex(43)}",
    f"'-----BEGIN PRIVATE KEY-----\\n' || {_random_base64(64)} || '\\n-----END PRIVATE KEY-----'",
)
_PASSWORD = _random_choice(
    "password",
    _random_alphanumeric(_random_int("size", 8, 20)),
    _random_hex(_random_int("size", 8, 28)),
    f"initcap(left({_PROSE_WORD}, 8)) || {_random_int('year', 1, 2030)} || {_random_literal('sign', ' ! # $')}",
)
_RANDOM_KEY = _random_choice(
    "key",
    _DIGEST,
    f"upper({_DIGEST})",
    _random_base64(40),
    _random_alphanumeric(_random_int("size", 20, 64)),
    _UUID,
)
_PLACEHOLDER = _random_choice(
    "placeholder",
    _random_literal(
        "stock",
        "YOUR_API_KEY_HERE <your-token> changeme example-secret-value replace_this_password REDACTED",
    ),
    _random_literal(
        "lookup",
        "os.environ[name] process.env.ACCESS_TOKEN getPassword() {{secret_name}} $SERVICE_TOKEN",
    ),
    f"repeat({_random_literal('filler', 'x X 0 *')}, {_random_int('size', 8, 40)})",
)
_IDENTIFIER = _random_choice(
    "identifier",
    f"concat_ws({_random_literal('joint', '_ - /')}, {_NOUN_SEQUENCE})",
    f"upper(concat_ws('_', {_NOUN_SEQUENCE}))",
    f"replace(initcap(concat_ws(' ', {_NOUN_SEQUENCE})), ' ')",
)
_WORD_OR_NUMBER = _random_choice(
    "plain",
    _PROSE_WORD,
    f"initcap({_PROSE_WORD})",
    f"upper({_PROSE_WORD})",
    f"translate({_random_hex(_random_int('size', 8, 22))}, 'abcdef', '135792')",
)

_ASSIGNMENT_OPERATOR = _random_literal("equals", '=| = "|: |="|": "| = ', "|")
_SECRET_NAMES = "token api_key apiKey secret client_secret password PASSWORD pwd AUTH_TOKEN aws_secret_access_key"
_SECRET_PREFIX = f"{_random_literal('name', _SECRET_NAMES)} || {_ASSIGNMENT_OPERATOR}"
_NON_SECRET_PREFIX = f"{_random_literal('name', 'sha256 md5 checksum commit etag integrity request_id uuid version')} || {_ASSIGNMENT_OPERATOR}"
_GENERIC_PREFIX = f"{_random_literal('name', 'value title Note class type path status')} || {_ASSIGNMENT_OPERATOR}"
_PROSE_PREFIX = _random_literal("prose", "see the |and then |we used |as in ||(", "|")

# Each template is (is_secret, prefix expression, value expression).
_EXAMPLE_TEMPLATES = [
    (
        True,
        _random_choice(
            "place",
            _SECRET_PREFIX,
            _GENERIC_PREFIX,
            _PROSE_PREFIX,
            "'access_key_id = '",
        ),
        _ISSUED_TOKEN,
    ),
    (True, _SECRET_PREFIX, _RANDOM_KEY),
    (
        True,
        _random_choice(
            "place", _SECRET_PREFIX, "'Authorization: Bearer '", "'the token is '"
        ),
        _RANDOM_KEY,
    ),
    (
        True,
        _random_choice("place", _SECRET_PREFIX, _SECRET_PREFIX, "'postgres://admin:'"),
        _PASSWORD,
    ),
    (
        False,
        _SECRET_PREFIX,
        _random_choice("harmless", _PLACEHOLDER, _PLACEHOLDER, _IDENTIFIER),
    ),
    (
        False,
        _random_choice(
            "place",
            _NON_SECRET_PREFIX,
            _NON_SECRET_PREFIX,
            "'fixed in commit '",
            _PROSE_PREFIX,
        ),
        _RANDOM_KEY,
    ),
    (
        False,
        _random_choice("place", _GENERIC_PREFIX, _PROSE_PREFIX),
        _random_choice("harmless", _IDENTIFIER, _WORD_OR_NUMBER),
    ),
    (
        False,
        _random_choice("place", _PROSE_PREFIX, _PROSE_PREFIX, "'the key '"),
        _WORD_OR_NUMBER,
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, lines: int = DEFAULT_SYNTHETIC_LINES, first_line: int = 0
) -> DataFrame:
    """Generate deterministic rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""
    when_clauses = (
        f"WHEN {i} THEN named_struct('is_secret', {is_secret}, 'lead', {prefix}, 'value', {value})"
        for i, (is_secret, prefix, value) in enumerate(_EXAMPLE_TEMPLATES)
    )
    common_paths = "src/app/main.py web/page notes.txt"
    path_sql = f"""if(line.is_secret,
        {_random_literal("path", f"{common_paths} .env config/prod.yml deploy/run.sh tests/live.py")},
        {_random_literal("path", f"{common_paths} config/app.yml tests/unit.py docs/readme.md package.lock")})"""
    suffix_sql = f"""CASE WHEN line.lead LIKE '%"' THEN '"' WHEN line.lead LIKE '%:' THEN '@db' ELSE '' END
        || {_random_literal("trail", " and so on|| ", "|")}"""
    lines_df = (
        spark.range(first_line, first_line + lines, numPartitions=1)
        .selectExpr(
            "id",
            f"explode(array(CASE id % {len(_EXAMPLE_TEMPLATES)} {' '.join(when_clauses)} END)) AS line",
        )
        .selectExpr(
            "line",
            f"line.lead || line.value || {suffix_sql} AS text",
            f"{path_sql} AS path",
        )
    )
    candidates_df = (
        find_candidates(lines_df, "path")
        .select("line", inline_outer("findings"))
        .filter(isnotnull("candidate"))
    )
    matches_value = contains("line.value", "candidate") | contains(
        "candidate", "line.value"
    )
    return candidates_df.withColumn(
        "is_secret", col("line.is_secret") & matches_value
    ).drop("line")
