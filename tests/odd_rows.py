"""Six small tables of malformed and edge-case data. All IDs, names and malformed lines are synthetic."""

import random

from tests.helpers import (
    make_action_line,
    with_arrival_times,
    numbered,
    make_posting_line,
    make_tsv_line,
)

VALID_IDS = [
    "1",
    "01",
    "+1",
    " 1 ",
    "-1",
    "0",
    "-0",
    "9223372036854775807",
    "9223372036854775808",
    "1" * 20,
]
INVALID_IDS = [
    "",
    " ",
    "\\N",
    "NULL",
    "u1",
    "1L",
    "1.0",
    "1_0",
    "1e3",
    "１",
    "1 1",
    "+",
    "1\u2028",
    "1\x0b",
]
GROUP_VALUES = [
    "00",
    " 0 ",
    "+0",
    "-0",
    "0" * 25,
    "1",
    "10",
    "0.0",
    "0.7",
    "abc",
    "",
    "\\N",
]
ACTION_TYPES = [
    "VIEW",
    " view ",
    "",
    "\\N",
    'apply,"quick"',
    '"view',
    "a\\",
    "投递",
    "é",
    "e\u0301",
    "x" * 5000,
]
TIMESTAMPS = [
    *[
        "2024-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ],
    *[
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024/03/01 10:00:00",
        "2024-3-1 10:00:00",
        " 2024-03-01 10:00:00",
    ],
    *["2024-03-01", "2024-03-01T10:00:00", "2024-13-01 10:00:00", ""],
]

ACTION_LINES = [
    *[
        make_action_line(**{field: raw_id})
        for field in ("user", "school", "job")
        for raw_id in VALID_IDS + INVALID_IDS
    ],
    *[make_action_line(bg=group) for group in GROUP_VALUES],
    *[
        make_action_line(what=action_type, user="2", job="101", school="11")
        for action_type in ACTION_TYPES
    ],
    *[
        make_action_line(when=timestamp, user="3", job="102", school="12")
        for timestamp in TIMESTAMPS
    ],
    *[
        make_action_line(user=str(user), job=str(job), school="13")
        for user in range(1, 5)
        for job in range(100, 109)
    ],
    *[make_action_line()] * 60,
    *[
        "",
        "\t\t\t\t",
        "\t\t\t\t\t",
        "0,view,1,,10,100",
        make_action_line() + "\textra\t",
        make_action_line().rpartition("\t")[0],
    ],
    make_action_line(user="x", school="x", job="x"),
    make_action_line(school="x", job="x"),
    make_tsv_line("bg", "action", "UserID", "time", "s_SchoolId", "s_JobId"),
]

# A log with nulls and duplicate rows, followed by the expected (id, reason, text) of its rejected rows.
LOG_WITH_NULLS = [
    *[
        (1, make_action_line(), None),
        (2, None, None),
        (3, "", None),
        (4, make_action_line(bg="1"), None),
    ]
    * 2,
    *[(None, make_action_line(), None), (1, make_action_line(bg="1", job="x"), None)],
]
LOG_WITH_NULLS_REJECTS = [
    *[(2, "too_few_fields", None), (3, "too_few_fields", "")] * 2,
    (1, "bad_job_id", LOG_WITH_NULLS[-1][1]),
]

POSTING_LINES = [
    make_posting_line("100", "201"),
    *[
        make_posting_line("101", "201"),
        make_posting_line("101", "201"),
        make_posting_line("101", "202"),
    ],
    *[
        make_posting_line("102", ""),
        make_posting_line("103", "\\N"),
        make_posting_line("104", " 201"),
        make_posting_line("105", "201,202"),
    ],
    *[
        make_posting_line("106", "203", width=51),
        make_posting_line("107", "204", width=50),
        make_posting_line("108 ", "205"),
    ],
    *[
        make_posting_line("1", "206"),
        make_posting_line("01", "207"),
        make_posting_line("1" * 20, "208"),
    ],
    *[
        make_posting_line("", "209"),
        make_posting_line("", "210"),
        make_posting_line("\\N", "209"),
        make_posting_line("\\N", "209"),
    ],
    *[
        make_posting_line("999", "211"),
        make_posting_line("999", "211"),
        "",
        "100\ttitle",
    ],
]

SCHOOLS = [
    ("10", "7", "020101", "201"),
    *[
        ("11", "7", "020201", "202"),
        ("11", "7", "020201", "202"),
        ("11", None, None, "202"),
    ],
    *[("12", None, None, None), ("13", "7", "", ""), ("13", "7", "020101 ", "\\N")],
    *[
        ("1", "7", "020301", "203"),
        ("001", "7", "020302", "203"),
        (" 1 ", "7", "line\nbreak", "203"),
    ],
    *[
        ("0", "7", "020401", "204"),
        ("1.0", "7", "020402", "204"),
        ("1" * 20, "7", "020403", "204"),
    ],
    *[
        ("9223372036854775807", "7", "020501", "205"),
        ("9223372036854775808", "7", "020502", "205"),
    ],
    *[
        (None, None, None, None),
        (None, "7", "020601", "206"),
        ("tmp-1", "7", "020602", "206"),
    ],
    *[("", "7", None, "207"), ("", "7", "207", None)],
]

NUMBERS = [
    ".5",
    "1.",
    "+3",
    "-0",
    " 2 ",
    "1.2E+01",
    "1e-999",
    "1e999",
    "-1e999",
    "",
    "\\N",
    "x",
    "nan",
    "inf",
]
NUMBERS += [
    "Infinity",
    "1.0d",
    "1f",
    "1_0",
    "0x10",
    "0x1p3",
    "1,5",
    "１",
    ".",
    "1e",
    "- 1",
    "1\u0085",
]
NUMBERS += ["1E999", "9" * 309]
LABELS = ["1.0", " 1", "-0", "2", "-1", "0.5", "1.7", "-0.5", "NaN", "1e999", ""]
UIDS = [
    "",
    "\\N",
    "uid",
    "\ufeffuid",
    " 1",
    "01",
    "A",
    "a",
    '"1",web',
    '"',
    "a\\",
    "#1",
    "访客",
    "😀",
    "\uffff",
]


def make_feature_lines(count, seed):
    """Generate TSV lines labelled by a noisy function of the first two features, plus malformed and edge-case lines."""
    rng = random.Random(seed)

    def make_line(uid=None, label=None, width=11, **overrides):
        features = {
            f"feature{n}": round(rng.uniform(-2, 2), 2) for n in range(1, width - 1)
        }
        signal = (
            features.get("feature1", 0)
            - features.get("feature2", 0)
            + rng.gauss(0, 1.5)
        )
        uid = rng.randrange(1, 400) if uid is None else uid
        return make_tsv_line(
            uid,
            (signal > 0) + (signal > 3) if label is None else label,
            *(features | overrides).values(),
        )

    zeros = [0] * 9
    return [
        *[make_tsv_line(uid, index % 2, *zeros) for index, uid in enumerate(UIDS)],
        *[make_tsv_line(uid, 1, 9, *zeros[1:]) for uid in UIDS],
        *[make_line() for _ in range(count)],
        *[make_line(uid=uid) for uid in (1, 2, 3, 1, 1)],
        *[make_line(label=label) for label in LABELS],
        *[
            make_line(**{name: raw_value})
            for name in ("feature3", "feature9")
            for raw_value in NUMBERS
        ],
        *[make_line(width=width) for width in (2, 3, 10, 12, 13)],
        *[make_line(uid=2)] * 3,
        *[make_line(width=12, feature10="1e999"), make_line() + "\t", "", "1"],
        make_tsv_line("uid", "label", *[f"feature{n}" for n in range(1, 10)]),
    ]


SAVED_MODELS = [
    (5, [0.9, -0.8, 0.1, 0.0, 0.05, -0.02, 0.01, 0.2, -0.1], 0.0, None),
    (1, [0.0] * 9, 0.0, 0.5),
    (2, [900.0, -900.0, *[0.0] * 7], 0.25, 0.35),
    (9, [1.0] * 12, 0.0, 0.5),
    (3, [], 0.0, None),
]

TABLES = {
    "action_log": with_arrival_times(ACTION_LINES),
    "job_postings": numbered(POSTING_LINES),
    "schools": SCHOOLS,
    "train_lines": numbered(make_feature_lines(400, seed=1)),
    "test_lines": numbered(make_feature_lines(400, seed=2)),
    "saved_models": SAVED_MODELS,
}
