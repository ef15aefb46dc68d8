"""Edge-case data for a small retail dataset that meets the table contracts but guarantees nothing else.

Covers timestamps on and next to every boundary, tied, null and non-finite values, duplicate rows, and a hot key (one
customer has a third of all rows). All data, including the malformed JSON and text, is synthetic.
"""

import json
import math
import random
from datetime import date, timedelta

from spendcast.schemas import FEATURES, INTEGER_FEATURES
from tests.tables import append_parquet_file, parse_ts

HOT_CUSTOMER_ID = 7

_TICK = timedelta(microseconds=1)
_DAY = timedelta(days=1)
_CUSTOMER_IDS = [-3, 0, 2**63 - 1, *range(1, 260)]
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_BOUNDARY_TIMESTAMPS = [
    parse_ts(day) - timedelta(days=days_back)
    for day in (
        "2023-07-01",
        "2024-04-01",
        "2024-06-30",
        "2024-07-01",
        "2025-02-01",
        "2025-06-30",
        "2025-07-01",
    )
    for days_back in (-2, -1, 0, 29, 30, 89, 90)
]
# The first timestamp falls in the America/New_York DST gap.
_EDGE_CASE_TIMESTAMPS = list(
    map(
        parse_ts,
        (
            "2025-03-09 02:30",
            "1969-12-31 23:59:59.5",
            "1970-01-01",
            "2000-01-01",
            "2035-01-01",
        ),
    )
)
_EXTRACT_TIMESTAMPS = [
    parse_ts(time)
    for time in (
        "2025-01-01 01:00",
        "2025-02-01 01:00",
        "2025-02-01 01:00:00.000001",
        "2025-03-09 02:30",
        "2025-07-01 01:00",
        "2025-07-02 01:00",
        "2025-07-02 01:00:01",
        "2025-07-08 01:00",
    )
]
_NUMERIC_STRINGS = ["3.0", "1e1", " 12 ", "+7", "-0", ".5", "5.", "2.5", "1E-3"]
_INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "None",
    "NaN",
    "Infinity",
    "12,50",
    "1e999",
    "1d",
    "0x10",
    "١٢",
    "1\n",
    "9" * 400 + "x",
]
_INVALID_JSON_OBJECTS = [
    "",
    " ",
    "12",
    "null",
    '"text"',
    "[]",
    '[{"CustomerID": 1}]',
    '{"CustomerID": 1',
    "{'CustomerID': 1}",
]
_JSON_WITH_TRAILING_DATA = [
    '{"CustomerID": 1}' + suffix for suffix in (" x", '{"CustomerID": 2}', ",{}", "]")
]
_INVALID_IDS = [
    None,
    1.5,
    2.0,
    "guest",
    "",
    "1.0",
    True,
    [1],
    {"id": 1},
    2**63,
    str(2**63),
]


class EdgeCaseDataGenerator:
    """Generates edge-case rows, with one method named after each table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, data_dir, table):
        """Shuffle a table's rows and write them as three Parquet files."""
        rows = getattr(self, table)()
        self.random.shuffle(rows)
        for part in range(3):
            append_parquet_file(data_dir / f"{table}.parquet", table, rows[part::3])

    def customer_profiles(self):
        countries = ["DE", "DE", "UK", "de", "", None]
        channels = ["email", "email ", "Email", "", "çà", "a/b=c", None]
        return [
            {
                "customer_id": customer_id,
                "country": self.pick(countries),
                "acquisition_channel": self.pick(channels),
            }
            for customer_id in _CUSTOMER_IDS
            if self.random.random() < 0.9
        ]

    def invoice_lines(self):
        lines = {
            (line_id, extracted_at): {
                "line_id": line_id,
                "extracted_at": extracted_at,
                "customer_id": self._mostly(self._customer(), [None]),
                "invoice_no": self._mostly(
                    f"A{self.random.randrange(12)}", [None, "", "  ", "a1", " A1", "\t"]
                ),
                "invoice_date": self._mostly(
                    self._time(), [None, extracted_at, *_EDGE_CASE_TIMESTAMPS]
                ),
                "sale_price": self._mostly(
                    self.pick([0.1, 0.2, -0.3, 19.99, -19.99, 1.15, 250.0]),
                    _NON_FINITE_VALUES,
                ),
            }
            for line_id in [-(2**40), 2**62, *range(1200)]
            for extracted_at in self.random.sample(
                _EXTRACT_TIMESTAMPS, self.pick([1, 1, 2])
            )
        }
        valid_line = {
            "line_id": 1,
            "invoice_no": "Z",
            "invoice_date": parse_ts("2025-07-05"),
            "sale_price": -1.0,
        }
        return [
            *self._with_copies(list(lines.values())),
            valid_line | {"extracted_at": parse_ts("2025-07-09 01:00")},
        ]

    def behavior_events(self):
        events = []
        for _ in range(2500):
            event_time, arrived_at = self._happened_and_arrived()
            events.append(
                {
                    "customer_id": self._mostly(self._customer(), [None]),
                    "session_id": self._mostly(
                        f"s{self.random.randrange(6)}",
                        [None, "", " ", " s1"],
                        share=0.4,
                    ),
                    "event_timestamp": self._mostly(
                        event_time, [None, *_EDGE_CASE_TIMESTAMPS]
                    ),
                    "session_duration_seconds": self._mostly(
                        self.random.randrange(900), [None, -5]
                    ),
                    "event_type": self.pick(
                        [
                            "add_to_cart",
                            "page_view",
                            "checkout",
                            "Add_To_Cart",
                            "search ",
                            None,
                        ]
                    ),
                    "arrived_at": arrived_at,
                }
            )
        redelivered = [
            event | {"arrived_at": event["arrived_at"] + _DAY / 2}
            for event in events[::9]
        ]
        return self._with_copies(events + redelivered)

    def event_messages(self):
        messages = []
        for sequence_no in range(900):
            event_time, arrived_at = self._happened_and_arrived(
                _BOUNDARY_TIMESTAMPS[-7:-4]
            )
            iso_timestamp = f"{event_time.isoformat()}Z"
            fields = {
                "CustomerID": self._mostly(self._requested_id(), _INVALID_IDS),
                "event_id": self._mostly(self.pick(["e1", "E1"]), [None, "", 5]),
                "session_id": self._mostly("s1", [None, ' "é"\n', 5, ["s"]]),
                "event_type": self._mostly("search", [None, " Search", {}]),
                "event_timestamp": self._mostly(
                    iso_timestamp,
                    [None, "just now", iso_timestamp[:-1], "2025-13-01T00:00:00Z", 17],
                ),
                "session_duration_seconds": self._mostly(
                    61, [None, -1, "61", 61.0, 1e3, 2**63]
                ),
                "page": {"CustomerID": 1, "event_id": "inner"},
            }
            payload = json.dumps(
                {
                    name: value
                    for name, value in fields.items()
                    if self.random.random() < 0.95
                }
            )
            payload = self._mostly(
                payload, _INVALID_JSON_OBJECTS + _JSON_WITH_TRAILING_DATA
            )
            messages.append(
                {
                    "sequence_no": sequence_no,
                    "arrived_at": arrived_at,
                    "payload": payload,
                }
            )
        return messages

    def feature_snapshots(self):
        base_features = self._features()
        return [
            {
                "write_id": write_id,
                "customer_id": self._customer(),
                "event_time": self._time(_BOUNDARY_TIMESTAMPS[7:24:2]),
                "written_at": self._time(_BOUNDARY_TIMESTAMPS[7:24:2]),
                **self.pick(
                    [
                        self._features(),
                        base_features
                        | {
                            "tenure": write_id,
                            "monetary": self.pick(_NON_FINITE_VALUES),
                        },
                    ]
                ),
            }
            for write_id in range(1200)
        ]

    def feature_records(self):
        return [
            {
                "put_id": put_id,
                "customer_id": self._customer(),
                "event_time": self.pick(
                    [*_BOUNDARY_TIMESTAMPS[19:24:2], parse_ts("2025-07-07 12:00")]
                ),
                "written_at": self._time(),
                "entries": [self._entry() for _ in range(self.pick([0, 5, 14]))],
            }
            for put_id in range(600)
        ]

    def labelled_features(self):
        rows = [
            {
                "customer_id": self._mostly(self._customer(), [None]),
                "event_time": self.pick(
                    [None, parse_ts("2024-03-31"), parse_ts("2024-06-30 02:00")]
                ),
                "target_12m_spend": self._mostly(
                    self.pick([0.0, 0.0, 0.1, 0.2, -0.3, 80.5, 400.0]),
                    _NON_FINITE_VALUES,
                ),
                **self._features(),
                "purchase_count_90d": 3,
                "total_spend_30d": self.pick(_NON_FINITE_VALUES),
            }
            for _ in range(300)
        ]
        return [
            row | {"row_id": row_id}
            for row_id, row in enumerate(self._with_copies(rows))
        ]

    def score_requests(self):
        edge_case_lines = [
            *_INVALID_JSON_OBJECTS,
            *_JSON_WITH_TRAILING_DATA,
            "{}",
            '{"customerid": 1}',
            ' { "a": [{}], "CustomerID":999 } ',
        ]
        lines = (
            json.dumps({"CustomerID": self._mostly(self._requested_id(), _INVALID_IDS)})
            for _ in range(500)
        )
        return [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate([*lines, *edge_case_lines])
        ]

    def prediction_log(self):
        run_dates = [
            date(2024, 6, 30),
            date(2024, 7, 1),
            date(2024, 7, 2),
            date(2025, 6, 1),
            date(2025, 6, 8),
        ]
        scores = [
            {
                "run_date": self.pick(run_dates),
                "run_kind": self.pick(["production", "production", "shadow"]),
                "model_version": self.pick([1, 2]),
                "customer_id": self._customer(),
                "clv_prediction": self._mostly(
                    self.pick([5.0, self.random.randrange(-8, 99) / 4]),
                    _NON_FINITE_VALUES,
                ),
            }
            for _ in range(2500)
        ]
        single_score = scores[0] | {"run_date": date(2025, 6, 4), "clv_prediction": 0.0}
        nan_score = scores[0] | {
            "run_date": date(2025, 6, 15),
            "run_kind": "production",
            "clv_prediction": math.nan,
        }
        single_pair = [
            single_score | {"run_kind": kind} for kind in ("shadow", "production")
        ]
        return [*self._with_copies(scores), *single_pair, nan_score]

    def regression_cases(self):
        return [
            {
                "case_id": case_id,
                "expected_spend": self._mostly(
                    self.random.randrange(120) / 1, _NON_FINITE_VALUES
                ),
                "allowed_error": self._mostly(
                    self.pick([0.0, 30.0, 60.0, -1.0]), _NON_FINITE_VALUES
                ),
                **self._features(),
            }
            for case_id in range(80)
        ]

    def model_versions(self):
        stages = [
            "Production",
            "Staging",
            "Production",
            "Ready-for-Canary",
            "Staging",
            "None",
        ]
        return [
            {
                "model_version": 2 * i + 1,
                "stage": stage,
                "registered_at": self._time(),
                "train_rmse": 50.0 * i,
                "base_score": 50.0,
                "scaler": [
                    {"feature": name, "mean": 1.0, "scale": 2.0}
                    for name in reversed(FEATURES)
                ],
                "nodes": [
                    node
                    for tree_id in range(4)
                    for node in self._tree(tree_id, 0, depth=tree_id)
                ][::-1],
            }
            for i, stage in enumerate(stages)
        ]

    def _mostly(self, default, alternatives, share=0.12):
        return self.pick(alternatives) if self.random.random() < share else default

    def _with_copies(self, rows):
        return rows + rows[::15] + rows[:1] * 20

    def _customer(self):
        return self._mostly(self.pick(_CUSTOMER_IDS), [HOT_CUSTOMER_ID], share=1 / 3)

    def _requested_id(self):
        return self.pick([int, int, str])(self._customer())

    def _time(self, boundaries=_BOUNDARY_TIMESTAMPS):
        return self.pick(boundaries) + self.pick(
            [-_TICK, 0 * _TICK, 0 * _TICK, _TICK, _DAY / 2]
        )

    def _happened_and_arrived(self, boundaries=_BOUNDARY_TIMESTAMPS):
        event_time = self._time(boundaries) + timedelta(
            minutes=30
        ) * self.random.randrange(-2, 3)
        return event_time, event_time + self.pick(
            [-_TICK, 0 * _TICK, _DAY / 24, _DAY / 2, _DAY, _DAY + _TICK]
        )

    def _features(self):
        return {
            name: (
                self._mostly(self.random.randrange(6), [None])
                if name in INTEGER_FEATURES
                else self._mostly(
                    self.random.randrange(-9, 60) / 10,
                    [*_NON_FINITE_VALUES, 1e-7, 12345678.9],
                )
            )
            for name in FEATURES
        }

    def _entry(self):
        name = self._mostly(self.pick(FEATURES), [None, "CustomerID", "Recency"])
        raw_value = self._mostly(
            self.pick([*_NUMERIC_STRINGS, "1", "4"]),
            _INVALID_NUMERIC_STRINGS,
            share=0.05,
        )
        return self._mostly(
            {"feature_name": name, "value_as_string": raw_value}, [None], share=0.02
        )

    def _tree(self, tree_id, node_id, depth):
        if depth == 0:
            return [
                {
                    "tree": tree_id,
                    "node": node_id,
                    "leaf": self.random.randrange(-120, 160) / 4,
                }
            ]
        split = {
            "feature": self.pick(FEATURES),
            "threshold": self.pick([0.0, 0.5, 1.0]),
            "missing_left": node_id % 2 == 0,
        }
        children = self._tree(tree_id, 2 * node_id + 1, depth - 1) + self._tree(
            tree_id, 2 * node_id + 2, self.pick([0, depth - 1])
        )
        return [{"tree": tree_id, "node": node_id, **split}, *children]
