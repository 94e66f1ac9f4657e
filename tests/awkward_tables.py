"""Small versions of all input tables, covering many edge cases.

All patients, notes and malformed lines are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import vector

VALID_NUMBER_STRINGS = [
    " 2.0 ",
    "+3.5",
    ".9",
    "5.",
    "1e3",
    "-1",
    "25E-1",
    "12",
    "12.5",
    "0",
    "-0.0",
    "2.01",
    "7.25",
    "1e-400",
]
INVALID_NUMBER_STRINGS = [
    *(
        "",
        " ",
        "<0.1",
        "NaN",
        "inf",
        "-Infinity",
        "1.0d",
        "3f",
        "1,000",
        "1_000",
        "0x1A",
        "1e999",
    ),
    *("１２", ".", "1e", "+", "1.2.3", "\t5", "5\n", "1 2"),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t",
        " ",
        " 　",
        "ICU stay",
        "Difficulty walking",
        "ＩＣＵ",
        "İcu",
        "Check-up",
    ),
    *(
        'says "ouch", twice',
        "two\nlines",
        "cr\rand crlf\r\nend",
        "back\\slash\\",
        "#1 通訳 😀",
        " edges ",
        '"',
    ),
]
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 128,
    vector(),
    vector(1.0, None),
    vector(1.0, math.nan),
    vector(-math.inf, 1.0),
]

_PATIENT_IDS = [
    "",
    " ",
    "P1",
    "p1",
    "é",
    "😀",
    "～",
    "007",
    *(f"p{i:02}" for i in range(52)),
]
_START_TIME = datetime(2024, 12, 30, 23, 59, 59, 999999)


def make_all_tables() -> dict[str, list[dict]]:
    """Return the shuffled rows of every input table, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "patients": [
            {"id": patient_id, "zip": "00123"}
            for patient_id in [*_PATIENT_IDS[:40], None, "p01", "p01"]
        ],
        "encounters": _make_encounters(rng),
        "observations": _make_observations(rng),
        "conditions": _make_records(
            rng, 70, code=["007", None, ""], description=EDGE_CASE_TEXTS
        ),
        "export_lines": _make_export_lines(),
        "patient_features": _make_patient_features(rng),
        "patient_embeddings": _make_patient_embeddings(rng),
        "embedding_lines": [
            {"line_no": 3 * i, "line": line} for i, (line, _) in enumerate(JSONL_CASES)
        ],
        "outside_scores": _make_outside_scores(rng),
        "new_notes": _make_new_notes(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_records(rng: random.Random, count: int, **choices: list) -> list[dict]:
    """Generate random rows, with about a third skewed to one patient and some with unregistered or null IDs."""
    patient_ids = [*_PATIENT_IDS[:30], *_PATIENT_IDS[40:44], None]
    return [
        {
            "line_no": 7 * i - 20,
            "patient": "p02" if rng.random() < 1 / 3 else rng.choice(patient_ids),
            **{column: rng.choice(values) for column, values in choices.items()},
        }
        for i in range(count)
    ]


def _make_encounters(rng: random.Random) -> list[dict]:
    classes = [
        "inpatient",
        "INPATIENT",
        "inpatient ",
        "inpatient\n",
        "İnpatient",
        "emergency",
        None,
    ]
    rows = _make_records(
        rng,
        150,
        encounterclass=classes,
        description=EDGE_CASE_TEXTS,
        reasoncode=[None, "01"],
        reasondescription=EDGE_CASE_TEXTS,
    )
    return [
        *rows,
        {
            "line_no": 9001,
            "patient": "p25",
            "description": " ",
            "reasondescription": "\t",
        },
    ]


def _make_observations(rng: random.Random) -> list[dict]:
    rows = _make_records(
        rng,
        300,
        description=[
            "WBC",
            "WBC",
            "Creatinine",
            "Creatinine",
            "Hemoglobin",
            "wbc",
            "WBC ",
            "Pulse",
            "",
            None,
        ],
        value=[
            *VALID_NUMBER_STRINGS,
            *VALID_NUMBER_STRINGS,
            *INVALID_NUMBER_STRINGS,
            None,
        ],
        observed_ts=[
            _START_TIME,
            _START_TIME + timedelta(microseconds=1),
            _START_TIME - timedelta(days=900),
            None,
        ],
    )
    return [
        *rows,
        {"line_no": 9001, "description": "Remark", "value": "no number and no patient"},
    ]


def _make_patient_features(rng: random.Random) -> list[dict]:
    values = [*VALID_NUMBER_STRINGS * 4, *INVALID_NUMBER_STRINGS, None]
    return [
        {
            "patient_id": patient_id,
            **{lab: rng.choice(values) for lab in ("wbc", "hemoglobin", "creatinine")},
            "icu_admit": rng.choice([0, 0, 0, 1, 1, None, None, None, 2, -1]),
        }
        for patient_id in [*_PATIENT_IDS[:-4], "only in features"]
    ]


def _vectors(rng: random.Random, count: int) -> list:
    """Generate a mix of invalid, duplicate, scaled, negated, extreme-magnitude and random vectors."""
    edge_cases = [
        *INVALID_VECTORS,
        *[vector(1, 2, 3)] * (count // 3),
        vector(0.5, 1, 1.5),
        vector(-1, -2, -3),
    ]
    edge_cases += [vector(1e-40, 0, 1e-40), vector(3e38, 3e38)]
    vectors = edge_cases + [
        vector(*(rng.gauss(0, 1) for _ in range(5)))
        for _ in range(count - len(edge_cases))
    ]
    rng.shuffle(vectors)
    return vectors


def _make_patient_embeddings(rng: random.Random) -> list[dict]:
    return [
        {
            "patient_id": patient_id,
            "note": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "embedding": embedding,
        }
        for i, (patient_id, embedding) in enumerate(
            zip(_PATIENT_IDS, _vectors(rng, len(_PATIENT_IDS)))
        )
    ]


def _make_new_notes(rng: random.Random) -> list[dict]:
    notes = [
        {
            "note_id": 2**60 + i,
            "note": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
            "embedding": embedding,
        }
        for i, embedding in enumerate(_vectors(rng, 24))
    ]
    return notes + notes[:12]


def _make_outside_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "patient_id": (
                "p02" if rng.random() < 1 / 3 else rng.choice([*_PATIENT_IDS, None])
            ),
            "model_name": rng.choice(["a", "a", "A", "", None]),
            "prob": rng.choice(
                [
                    0.0,
                    -0.0,
                    0.5,
                    1.0,
                    1.5,
                    -0.1,
                    math.nan,
                    math.inf,
                    None,
                    *[rng.random()] * 6,
                ]
            ),
            "scored_ts": rng.choice(
                [
                    _START_TIME,
                    _START_TIME + timedelta(microseconds=1),
                    _START_TIME - timedelta(days=9),
                    None,
                ]
            ),
        }
        for _ in range(300)
    ]
    return [*rows, *rows[:20]]


SITE_FILES = {
    "plain": {
        "patients.csv": ["Id,GENDER", "001,F", "002,M", "002,M", "003,", ",F", "004"],
        "encounters.csv": [
            "Id,PATIENT,ENCOUNTERCLASS,DESCRIPTION,REASONCODE",
            'e1,001,Inpatient,"ICU, ""level"" 2",007',
            'e2,001,wellness,"two\nlines",',
            'e3,002,inpatient,"cut off',
            "e4,002,inpatient,ICU,,extra",
            "",
            'e5,"",inpatient,ICU,',
            *(f"e{i},003,wellness, visit {i} ," for i in range(6, 13)),
        ],
        "Encounters.csv": ["PATIENT", "ignored"],
        "observations.csv": [
            "VALUE,DESCRIPTION,PATIENT",
            *(
                "3f,WBC,001",
                " 13 ,WBC,001",
                "4,WBC,001",
                '"1,000",WBC,002',
                "6,WBC,009",
                ",,009",
                "n/a,Creatinine,001",
            ),
        ],
        "conditions.csv": ["DESCRIPTION,PATIENT,CODE", "Flu,001,0042", ",002,"],
    },
    "no registry": {
        "patients.csv": ["Id"],
        "PATIENTS.CSV": ["Id", "ignored"],
        "encounters.csv": ["PATIENT,DESCRIPTION"],
        "Encounters.csv": [
            '"patient_id",encounterclass,"a,b"',
            "001,inpatient,ICU",
            "002,inpatient,ICU",
        ],
        "Observations.csv": [
            "id,DESCRIPTION,VALUE",
            "001,Creatinine,2.5",
            "005,Creatinine,1",
            "006,Creatinine,0.5",
        ],
        "conditions.csv": ["PATIENT,START", "001,2020", "001,2021", "777,2021"],
    },
    "first column": {
        "Patients.csv": ["RECORD_NO", "001", "", '"0,2"'],
        "conditions.csv": ["SUBJECT,code", "001,A"],
    },
    "rejected": {
        "patients.csv": ["Id", "001"],
        "encounters.csv": ["Patient, PATIENT,description", "001,001,x", '"broken'],
        "observations.csv": ["SUBJECT,VALUE", "001,1"],
    },
    "absent columns": {"observations.csv": ["PATIENT,description,value", "001,WBC,20"]},
    "unrelated": {"manifest.csv": ["FILE", "x"]},
}


def _make_export_lines() -> list[dict]:
    lines = [
        (folder, name, line)
        for folder, files in SITE_FILES.items()
        for name in files
        for line in files[name]
    ]
    return [
        {"line_no": 2 * i, "folder": folder, "file_name": name, "line": line}
        for i, (folder, name, line) in enumerate(lines)
    ]


def _make_json_line(*omitted_fields: str, **overrides: object) -> str:
    record = {
        "patient_id": "p01",
        "note": "first",
        "icu_admit": 1,
        "embedding": vector(0.1, 1e-7),
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in record.items() if name not in omitted_fields}
    )


# Pairs of (input line, expected rejection reason). The reason is None for valid lines.
JSONL_CASES = [
    (_make_json_line(), None),
    (_make_json_line(), None),
    (
        _make_json_line(patient_id="new", note=' "é"\n😀 ', extra={"patient_id": 1}),
        None,
    ),
    (
        " "
        + _make_json_line("note", "icu_admit", patient_id="p03", embedding=[2] * 384)
        + " ",
        None,
    ),
    (
        _make_json_line(
            patient_id="new",
            icu_admit=-7,
            embedding=vector(10**25, 0.1234567890123456789, 1e300),
        ),
        None,
    ),
    (_make_json_line(note=None, icu_admit=None), None),
    (
        _make_json_line()[:-1] + ', "meta": {"t": 1, "t": 2}, "meta": [], "seal": {}}',
        None,
    ),
    (_make_json_line()[:-1] + ', "meta": {"t": }}', "invalid_json"),
    (_make_json_line()[:-1] + ', "meta": "\\q"}', "invalid_json"),
    (_make_json_line(note="BAD").replace("BAD", "\\q"), "invalid_json"),
    (_make_json_line() + ',{"seal":1}]}', "invalid_json"),
    ("", "invalid_json"),
    (_make_json_line()[:-9], "invalid_json"),
    (_make_json_line() + " x", "invalid_json"),
    (_make_json_line() + _make_json_line(), "invalid_json"),
    (_make_json_line() + "," + _make_json_line(), "invalid_json"),
    (_make_json_line() + "]", "invalid_json"),
    (_make_json_line().replace('"', "'"), "invalid_json"),
    (_make_json_line(embedding=vector(math.nan, 1)), "invalid_json"),
    (f"[{_make_json_line()}]", "not_an_object"),
    ('"text"', "not_an_object"),
    ("null", "not_an_object"),
    (_make_json_line(patient_id=7), "bad_patient_id"),
    (_make_json_line(patient_id=""), "bad_patient_id"),
    (_make_json_line(patient_id=None), "bad_patient_id"),
    (_make_json_line("patient_id", Patient_Id="p01"), "bad_patient_id"),
    (_make_json_line(note=5), "bad_note"),
    (_make_json_line(note=["a"]), "bad_note"),
    (_make_json_line(icu_admit="1"), "bad_icu_admit"),
    (_make_json_line(icu_admit=True), "bad_icu_admit"),
    (_make_json_line(icu_admit=1.0), "bad_icu_admit"),
    (_make_json_line(embedding=vector("0.5", 1)), "not_numbers"),
    (_make_json_line(embedding=vector(True, 1)), "not_numbers"),
    (_make_json_line(embedding=str(vector(1))), "not_numbers"),
    (_make_json_line("embedding"), "null_vector"),
    (_make_json_line(embedding=[]), "wrong_length"),
    (_make_json_line(embedding=vector(None, 1)), "not_finite"),
    (_make_json_line(embedding=vector(9.5)).replace("9.5", "1e999"), "not_finite"),
    (_make_json_line(embedding=vector()), "zero_vector"),
]
