"""A small campaign dataset covering every edge case the table schemas allow.

All data is synthetic. The malformed SMILES lines, responses and files are intentional.
"""

from __future__ import annotations

import json
import random

from tests.helpers import INF, NAN, at, make_result_json

_random = random.Random(7)
_pick = _random.choice
SECONDS_PER_DAY = 86_400
LARGE_ID = 2**62

ELEMENTS = [
    (1, "H", 1.01, 0.32),
    (5, "B", 10.8, 0.84),
    (6, "C", 12.01, 0.76),
    (7, "N", 14.01, 0.71),
    (8, "O", 16.0, 0.66),
    (17, "Cl", 35.45, 1.0),
    (35, "Br", 79.9, 1.2),
]
RUNS = [
    (1, "a.txt", 2, "dft", at(0)),
    (2, "b c.txt", None, None, at(1)),
    (3, "c.txt", 0, "md", at(2)),
    (4, "a.txt", 2**31 - 1, "DFT", at(3)),
    (5, "unused.txt", -1, "", at(4)),
]
LINES = [
    "CCO",
    "",
    " \t\N{IDEOGRAPHIC SPACE}",
    "\N{NO-BREAK SPACE}CCO\x1f",
    "\N{ZERO WIDTH NO-BREAK SPACE}CCO",
    "C C",
    "C(",
    "C[NH",
    ")CO(",
    "ClCBr",
    "c1cc[se]c1[nH][13CH2][2H][*][Na+]",
    "]C[N",
    "CCO\n",
    "[H][H]",
    "F/C=C\\F",
    "# list",
]
SMILES_LINES = [
    (10 * i - 50, (1, 1, 2, 3, 4, 9, 1)[i % 7], LINES[i % 16]) for i in range(70)
]
SMILES_LINES.append((LARGE_ID, 1, "CCO"))
MOL_IDS = [mol_id for mol_id, _, _ in SMILES_LINES]
MOL_IDENTIFIERS = [
    (mol_id, _pick(["i1", "i2", "i9", "", None])) for mol_id in MOL_IDS[::2]
]

_ATOMIC_NUMBERS = [0, 1, 1, 5, 6, 6, 7, 8, 17, 35]
ATOMS = [
    (mol_id, 3 * k - 2, _pick(_ATOMIC_NUMBERS), *(_random.random() * 4 for _ in "xyz"))
    for mol_id in [*MOL_IDS[6:55], 7777]
    for k in _random.sample(range(40), _pick([1, 2, 5, 9, 25]))
] + [
    (-50, 0, 6, 0.0, 0.0, 0.0),
    (-50, 1, 6, 0.0, 0.0, 0.0),
    (-50, 2, 8, 0.05, 0.0, 0.0),
    (-20, 0, 0, 1.0, 1.0, 1.0),
    *((LARGE_ID, k, 7, 0.1, 0.7, 1e6 + 0.3) for k in range(12)),
    *((8888, k, 6, 1.5 * k, 0.0, 0.0) for k in range(30)),
    *((9999, k, 6, 90.0 * k * k, -70.0 * k, 0.0) for k in range(8)),
]

JOB_IDS = [*range(1, 40), LARGE_ID]
RECEIPTS = [
    (
        _pick([*MOL_IDS, 12345]),
        _pick([*JOB_IDS, None, None]),
        at(_pick(range(9)) + 0.75),
        None,
    )
    for _ in range(90)
] + [(-50, None, at(1), "refused")]
RECEIPTS += RECEIPTS[:8]
PENDING_JOBS = [(7 * i - 20, _pick([*JOB_IDS, 500, 501, 502])) for i in range(60)]

PROPERTY_ENTRIES = {
    "total_energy": [
        {"value": -10.5, "units": "eV"},
        {"value": "-4.5e1"},
        -3,
        {"value": None},
    ],
    "band_gap": [
        {"value": 2.5, "units": "eV"},
        2.0,
        7,
        NAN,
        {"value": INF},
        {"value": "wide"},
    ],
    "converged": [True, False, {"value": True, "units": 5}, {"units": "eV"}],
    "ΔG/'x'": [
        "3.5",
        [1],
        None,
        {"value": [1, 2]},
        {"value": {"a": 1}},
        {"value": 1, "units": ""},
    ],
}
TIMESTAMP_STRINGS = [
    "2024-07-01 10:00:00",
    "2024-07-01T10:00:00.123456Z",
    "2024-03-10T02:30:00-03:30",
    "2024-07-01 10:00:00+14:00",
    "2024-02-30 10:00:00",
    "2024-07-01",
    "n/a",
    None,
    5,
]


def _random_result_json(job_id, indent=None) -> str:
    names = _random.sample(sorted(PROPERTY_ENTRIES), _pick([0, 2, 4]))
    return make_result_json(
        job_id,
        _pick(
            ["COMPLETED", "COMPLETED", "COMPLETED", "FAILED", "ERROR", "RUNNING", None]
        ),
        _pick(["CCO", "CCN", "NEW", None, 5]),
        indent,
        submission_time=_pick(TIMESTAMP_STRINGS),
        completion_time=_pick(TIMESTAMP_STRINGS),
        error=_pick([None, 7, "", "SCF  failed after 12 cycles \nmore", " Échec 3"]),
        properties=_pick(
            [{name: _pick(PROPERTY_ENTRIES[name]) for name in names}] * 5 + [[1], None]
        ),
    )


IN_PROGRESS_BODIES = [
    '{"job_id":"1","status":"RUNNING","progress":0.5}',
    '{"job_id":"1","status":"RUNNING"}',
    '{"job_id": 1, "status": "QUEUED"}',
    '{"job_id":"1","status":""}',
    '{"status":"completed"}',
    '{"status":" COMPLETED"}',
    '{"Status":"COMPLETED"}',
    '{"status":5}',
    '{"x":{"status":"FAILED"}}',
]
MALFORMED_BODIES = [
    None,
    None,
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"status":"COMPLETED"',
    '{"status":"A"} x',
]


def _random_response(seq: int) -> tuple:
    job_id = _pick([1, _pick(JOB_IDS), _pick([*JOB_IDS, 500, 501])])
    may_finish = job_id not in (500, 501) and _random.random() < 0.35
    body = (
        _pick([_random_result_json(job_id), _pick(MALFORMED_BODIES)])
        if may_finish
        else _pick(IN_PROGRESS_BODIES[:2] * 6 + IN_PROGRESS_BODIES)
    )
    polled_at = at(
        _pick([0, 0, 2 * SECONDS_PER_DAY]) + 20 * _pick(range(200)) + _pick([0, 0, 0.5])
    )
    return (
        5 * seq - 100,
        job_id,
        polled_at,
        body,
        _pick([None, "Timeout after 30 s", "HTTP 502"]),
    )


RESPONSES = [_random_response(seq) for seq in range(400)]
RESPONSES += _random.sample(RESPONSES, 40)

RESULT_FILES = [
    (
        f"lab{i}/run/{job}.json",
        at(_pick(range(4))),
        _random_result_json(_pick([job, str(job), None]), 2),
    )
    for i, job in enumerate(_random.choices([1, 1, 1, *range(30, 50), 900], k=70))
] + [
    ("lab1/run/corrupt.json", at(0), '{"job_id": "3", "status": "COMP'),
    ("lab1/run/4.json", at(0), ""),
    ("lab1/run/5.json", at(0), "[]"),
    ("lab1/run/job-x.json", at(0), make_result_json()),
    ("lab1/run/6.json", at(0), make_result_json("1" * 19)),
    ("lab1/run/7.json", at(0), make_result_json(7.0)),
    ("lab1/run/8.json", at(0), make_result_json(-8, "RUNNING")),
    ("lab1/run/9.JSON", at(0), make_result_json(9)),
    ("lab1/run/10.json.tmp", at(0), make_result_json(10)),
    ("11.json", at(0), make_result_json("011")),
    ("11_submit.json", at(0), make_result_json(11, "SUBMITTED")),
    ("12_submit.json", at(0), make_result_json(12, "SUBMITTED")),
    *(
        (f"lab1/run/{job}_submit.json", at(0), make_result_json(job, "SUBMITTED"))
        for job in (4, 6, 8, 13)
    ),
    ("lab2/run/14_submit.json", at(0), "{"),
    (
        "lab1/run/pending_jobs.json",
        at(0),
        json.dumps(["4", 8, None, "", "x", 2.0, [1], "4", True]),
    ),
    ("lab2/run/pending_jobs.json", at(0), '["14", '),
    ("lab3/run/pending_jobs.json", at(0), '{"jobs": ["1"]}'),
    ("lab4/run/pending_jobs.json", at(0), "[]"),
    ("pending_jobs.json", at(0), "[12]"),
]

STORED_JOB_IDS = [*range(25, 36), *range(100, 330), 501, LARGE_ID]
SMILES_VARIANTS = (
    ["CCO"] * 15 + ["", None, "OCC", "cco"] + ["C" * n + "N" for n in range(1, 30)]
)
STATUSES = ["COMPLETED"] * 12 + ["FAILED", "ERROR", "RUNNING", "completed", None]
CALCULATIONS = [
    (
        job,
        _pick(SMILES_VARIANTS),
        _pick(
            [None, "", "i1", "CCO", *(f"i{n}" for n in _random.sample(range(900), 30))]
        ),
        _pick(["C2H6O", "C2H6O", "CH3Cl", "C4H14N2+2", "H2*", "CH3CH3", "", "+", None]),
        _pick(["dft", "dft", "dft", "md", "DFT", None]),
        _pick(STATUSES),
        _pick(
            [
                None,
                *(
                    at(_pick([-1, 0, 1, 9, 40]) * SECONDS_PER_DAY + 0.25)
                    for _ in range(9)
                ),
            ]
        ),
        _pick(
            [
                None,
                *(
                    at(_pick([0, 1, 12, 41]) * SECONDS_PER_DAY + _pick(range(99)))
                    for _ in range(9)
                ),
            ]
        ),
    )
    for job in STORED_JOB_IDS
] + [
    (400, "FF", None, None, None, "FAILED", None, None),
    (401, "FF", None, None, "dft", "ERROR", None, at(5)),
    (402, "BB", None, None, "md", "FAILED", None, None),
    (403, "BB", None, None, "md", None, None, None),
    (404, "BB", None, None, "opt/x", "ERROR", None, None),
]

UNITS = {
    **dict.fromkeys(
        ["total_energy", "band_gap", "formation_energy", "homo", "energy/atom"], "eV"
    ),
    "dipole_moment": "D",
    "Band_Gap": "eV",
    "ΔG/'x'": None,
}


def _random_property_value() -> float | None:
    typical_value = round(_random.gauss(1, 2), 1)
    return _pick(
        [typical_value] * 60 + [None, NAN, INF, -INF, 2.0, 40.0, 1e3 * typical_value]
    )


PROPERTIES = [
    (job, name, _random_property_value(), _pick([units] * 25 + [None, "", "Ha"]))
    for job in [*STORED_JOB_IDS, *STORED_JOB_IDS[::9], 900, 901]
    for name, units in UNITS.items()
    if _random.random() < 0.85
] + [
    *((job, "constant", 0.1, "K") for job in STORED_JOB_IDS[:30]),
    *((job, "converged", float(job % 4 > 0), None) for job in STORED_JOB_IDS[::2]),
    (100, "single", 5.0, None),
    (100, "never_finite", NAN, None),
    (101, "never_finite", None, None),
]
PROPERTIES += PROPERTIES[::40]

ROWS_BY_TABLE = {
    "elements": ELEMENTS,
    "runs": RUNS,
    "smiles_lines": _random.sample(SMILES_LINES, len(SMILES_LINES)),
    "mol_identifiers": MOL_IDENTIFIERS,
    "atoms": _random.sample(ATOMS, len(ATOMS)),
    "receipts": RECEIPTS,
    "pending_jobs": _random.sample(PENDING_JOBS, len(PENDING_JOBS)),
    "responses": RESPONSES,
    "result_files": RESULT_FILES,
    "calculations": CALCULATIONS,
    "imported_calculations": [(1, "CCO", "C2H5O"), (2, None, None)],
    "calc_properties": PROPERTIES,
}
