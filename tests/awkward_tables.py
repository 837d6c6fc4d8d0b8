"""Small input tables that cover ties, boundary values, missing data and key skew.

All data is synthetic, including the malformed CSV lines and request bodies.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

from tests.support import write_table

HEADER = "Hours Used Per Day,Cost,User Age,Needs Replacement,Primary Usage,Brand,Computer Age (Months)"
VALID_RECORD = {
    "hours_used_per_day": 20.0,
    "cost": 12000,
    "user_age": 50,
    "primary_usage": 1,
    "brand": 2,
    "computer_age_months": 48,
}

# 02:30 on 9 March 2025 falls in the daylight saving time gap in North American time zones.
_START_TIME = datetime(2025, 3, 2, 2, 30)
_FEATURE_VALUES = {
    "hours_used_per_day": [
        1.0,
        11.999,
        12.0,
        12.25,
        12.5,
        15.999,
        16.0,
        24.0,
        24.1,
        0.0,
        -0.0,
        -1.0,
        None,
        nan,
    ],
    "cost": [
        5000.0,
        9500.0,
        12500.5,
        27500.0,
        50000.0,
        1234567.5,
        -900000.0,
        0.0,
        inf,
        None,
    ],
    "user_age": [8.0, 36.5, 40.0, 65.0, 120.0, 121.0, -inf],
    "primary_usage": [1, 2, 3, 4, 4, 0, None],
    "brand": [3, 3, 3, 3, 3, None],
    "computer_age_months": [36.0],
}
_LABELS = [0, 0, 0, 1, 1, 2, None]
_SCORES = [
    0.0,
    0.03125,
    0.1,
    0.12345,
    0.3,
    0.49996,
    0.5,
    0.9,
    1.0,
    1.5,
    -0.1,
    nan,
    None,
]
_METRIC_VALUES = [0.2, 0.2, 0.3, 0.3, 0.0, nan, inf, None]
_CSV_LINES = [
    "12.5,20000,40,0,1,2,30",
    "16,1.5E+04,.5,+1,4,5,7.\r",
    ' "3.0" ,\t"" , 8 ,"1",2,3,-4e-2',
    ",,,,,,",
    "1,2,3,7,1,1,1",
    "1e999,2,3,0,1,1,1",
    "NaN,2,3,0,1,1,1",
    "1d,2,3,0,1,1,1",
    '" 1",2,3,0,1,1,1',
    '",2,3,0,1,1,1',
    "1,2,3,0.0,1,1,1",
    "1,2,3,0,1234567890,1,1",
    "1 2,2,3,0,1,1,1",
    "1,2,3,0,1,1",
    "1,2,3,0,1,1,1,",
    HEADER,
    "",
    " \t\r",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate edge case data for every input table and write it to ``data_dir``."""
    rng = random.Random(seed)

    def skewed_id(max_id: int) -> int:
        return rng.choice([1, rng.randint(1, max_id)])

    def random_time() -> datetime:
        return _START_TIME + timedelta(
            days=rng.choice([0, 1, 7, 8, 14, 28]), microseconds=rng.choice([0, 0, 1])
        )

    def random_features() -> dict:
        return {name: rng.choice(values) for name, values in _FEATURE_VALUES.items()}

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    computers = [
        {
            "computer_id": computer_id,
            "fleet_id": skewed_id(5),
            "cohort": rng.choice(["reference", "current", "current", "Current"]),
            "recorded_at": random_time(),
            "needs_replacement": rng.choice(_LABELS),
            **(VALID_RECORD if computer_id % 3 == 0 else random_features()),
        }
        for computer_id in range(1, 151)
    ]
    computers.append(
        {
            "computer_id": 151,
            "fleet_id": 9,
            "cohort": "a/b=01",
            "recorded_at": _START_TIME,
        }
    )
    predictions = [
        {
            "prediction_id": prediction_id,
            "fleet_id": skewed_id(7),
            "computer_id": rng.choice([skewed_id(30), skewed_id(160), None]),
            "requested_at": random_time(),
            "logged_at": random_time(),
            "probability": rng.choice(_SCORES),
            **random_features(),
        }
        for prediction_id in range(400)
    ]
    reports = [
        {
            "report_id": report_id,
            "computer_id": rng.choice([skewed_id(30), skewed_id(200)]),
            "observed_at": random_time(),
            "reported_at": random_time(),
            "needs_replacement": rng.choice(_LABELS),
        }
        for report_id in range(150)
    ]
    scores = [
        {
            "run_id": run_id,
            "computer_id": computer_id,
            "needs_replacement": rng.choice(labels),
            "probability": rng.choice(probabilities),
        }
        for run_id, num_rows, labels, probabilities in [
            ("mixed", 160, _LABELS, _SCORES + [rng.random() for _ in range(80)]),
            ("constant", 20, [0, 1], [0.5]),
            ("negatives", 10, [0], _SCORES),
            ("positives", 10, [1], _SCORES),
            ("unusable", 3, [None], _SCORES),
        ]
        for computer_id in range(1, num_rows + 1)
    ]
    runs = [
        {
            "run_id": f"{rng.getrandbits(128):032x}",
            "cycle_id": skewed_id(40),
            "fleet_id": skewed_id(7),
            "model_name": rng.choice(
                ["RandomForest", "BoostedTrees", "BoostedTrees", "Ästhetic"]
            ),
            "run_status": rng.choice(
                ["FINISHED", "FINISHED", "FINISHED", "finished", "FAILED"]
            ),
            "started_at": random_time(),
            "params": rng.choice(
                [
                    None,
                    [
                        {
                            "param_name": rng.choice(["a", "A", None]),
                            "param_value": rng.choice(["1", "", None]),
                        }
                    ]
                    * 2,
                ]
                + [
                    [
                        {"param_name": "a", "param_value": "1"},
                        None,
                        {"param_name": "a", "param_value": None},
                    ],
                    [],
                ]
            ),
            "metrics": {
                name: rng.choice(_METRIC_VALUES)
                for name in ("roc_auc", "avg_precision", "f1")
            },
        }
        for _ in range(200)
    ]
    trials = [
        {
            "cycle_id": skewed_id(12),
            "trial_number": trial_number,
            "trial_value": rng.choice([*_METRIC_VALUES, trial_number / 400]),
            "datetime_start": random_time(),
            "datetime_complete": rng.choice(
                [
                    random_time(),
                    random_time() + timedelta(seconds=trial_number / 7),
                    None,
                ]
            ),
            "params_gamma": rng.choice([None, nan, 1e-300, 0.1 + 0.2]),
            "params_max_depth": rng.choice([None, 3, 10]),
            "trial_state": rng.choice(
                ["COMPLETE", "COMPLETE", "COMPLETE", "PRUNED", ' odd, "state"\n', ""]
            ),
        }
        for trial_number in range(150)
    ]
    summaries = [
        None,
        "{}",
        "[]",
        '{"winner": "BoostedTrees", "registry_version": "7", "metrics": {"roc_auc": 1, "f1": "0.5"}}',
        '{"winner": null, "registry_version": 2, "metrics": [1]}',
        '{"metrics": {"roc_auc": "high", "avg_precision": 0.25, "f1": null}, "winner": "Other", "Winner": "x"}',
        '{"winner": "RandomForest"} and more',
        '{"winner": "RandomForest", "registry_',
    ]
    versions = [
        {
            "fleet_id": fleet_id,
            "registry_version": version,
            "cycle_id": rng.randint(30, 90),
            "run_id": f"{rng.getrandbits(128):032x}",
            "model_name": rng.choice(["RandomForest", "BoostedTrees"]),
            "registered_at": random_time(),
            "summary_json": summary,
        }
        for fleet_id, summary in zip(
            [1, 2, 3, 4, 5, 10, 11, 12], summaries, strict=True
        )
        for version in rng.sample(range(1, 30), 4)
    ]
    records = [
        VALID_RECORD,
        VALID_RECORD | {"cost": "1e3", "brand": 5.0, "note": '"{é}"'},
        VALID_RECORD | {"hours_used_per_day": 24, "user_age": 120, "cost": 0},
        VALID_RECORD | {"hours_used_per_day": 24.1, "primary_usage": 1.5},
        VALID_RECORD | {"cost": None, "user_age": "NaN", "brand": True},
        {"Cost": 1},
        7,
        None,
        [VALID_RECORD],
        json.dumps(VALID_RECORD),
    ]
    bodies = [json.dumps(body) for body in (*records, records, records[:3], [])]
    bodies += [
        None,
        "",
        bodies[0][:-1],
        bodies[0] + "x",
        f" \n{bodies[0]}\t",
        bodies[0].replace('"', "'"),
    ]
    requests = [
        {
            "request_id": i,
            "received_at": random_time(),
            "logged_at": random_time(),
            "endpoint": path,
            "request_body": body,
        }
        for i, (path, body) in enumerate(
            product(("/predict", "/predict/batch", "/Predict"), bodies)
        )
    ]
    files = {
        (1, "original"): _CSV_LINES,
        (1, "augmented"): rng.choices(_CSV_LINES, k=120),
        (2, "original"): [],
        (2, "augmented"): _CSV_LINES[:3],
        (3, "augmented"): _CSV_LINES[:2],
        (4, "original"): _CSV_LINES[:5],
        (4, "augmented"): _CSV_LINES[:1],
        (4, "other"): _CSV_LINES[:1],
    }
    lines = [
        {
            "delivery_id": delivery_id,
            "file_kind": kind,
            "line_no": line_no,
            "line_text": text,
        }
        for (delivery_id, kind), texts in files.items()
        for line_no, text in enumerate(
            ["\N{BYTE ORDER MARK}" + HEADER, *texts], start=1
        )
    ]
    labels = [
        ("Games (2)", "primary_usage", 2),
        ("Office (1)", "primary_usage", 1),
        ("Mondaré (3)", "brand", 3),
    ]
    entries = [
        {
            "entry_id": entry_id,
            "submitted_at": random_time(),
            "primary_usage_label": rng.choice(
                ["Games (2)", "Office (1)", "Games (2)", "games (2)", "Mondaré (3)"]
            ),
            "brand_label": rng.choice(
                ["Mondaré (3)"] * 3
                + ["Mondare\N{COMBINING ACUTE ACCENT} (3)", "", None]
            ),
            **random_features(),
        }
        for entry_id in range(80)
    ]

    write_table(data_dir, "computers", computers)
    write_table(data_dir, "served_predictions", with_duplicates(predictions))
    write_table(data_dir, "label_reports", with_duplicates(reports))
    write_table(data_dir, "holdout_scores", with_duplicates(scores))
    write_table(data_dir, "training_runs", runs)
    write_table(data_dir, "tuning_trials", with_duplicates(trials))
    write_table(data_dir, "model_versions", versions)
    write_table(data_dir, "score_requests", with_duplicates(requests))
    write_table(data_dir, "usage_file_lines", rng.sample(lines, len(lines)))
    write_table(
        data_dir,
        "category_labels",
        [dict(zip(("label_text", "feature", "code"), row)) for row in labels],
    )
    write_table(data_dir, "form_entries", entries)
