"""Small synthetic test tables with frequent key collisions and deliberately corrupted values.

Values are sampled from short lists of boundary and near-boundary cases, so ties, branching paths,
long payment chains, duplicates and malformed values occur frequently.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime

from paysieve.schemas import ALERT, APP_EVENT, DATASET, PAYMENT, RecordSchema
from tests.support import Tables, Values, at, mule

NAN, INF = math.nan, math.inf
USERS = ["a", "b", "c", "d", "e", "f", "g", "", "É", "\U0001f600", "￿"]
TEXTS = [
    "3.1",
    "",
    " x ",
    'say "hi", go',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "{}",
    "[1]",
    '"NaN"',
    "null",
]
NUMBER_CELLS = [
    "3",
    "3.0",
    " 2.5 ",
    "1.25e2",
    "-0.0",
    ".5",
    "7.",
    "+4",
    "nan",
    "inf",
    "1e999",
    "12,50",
    "1d",
    "0x10",
]
FLAG_CELLS = ["true", "TRUE", "False", "1", "0", "1.0", " true", "yes"]
LABEL_CELLS = [
    "0",
    "0",
    "0",
    "1",
    " Normal ",
    "YES",
    "fraud",
    "pending",
    "not_fraud",
    "\t1",
]
INVALID_TIMESTAMPS = [
    "2026-02-30T10:15:00Z",
    "2026-03-02",
    "2026-03-02T12:00",
    " 2026-03-02T12:00:00",
    "2026-03-02 24:00:00",
]
ALTERNATE_FORMAT_TIMESTAMPS = [
    "2026-03-02 12:00:01",
    "2026-03-02T08:30:02.5-03:30",
    "2026-03-02T12:00:03.000001Z",
]
WRONG_TYPE_VALUES = [
    None,
    NAN,
    "NaN",
    "7",
    7,
    3.0,
    2**31,
    -(2**31),
    True,
    "true",
    "",
    {"tx_id": "inner"},
    [1],
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " \t\n",
    "null",
    "42",
    '[{"tx_id": "x"}]',
    '{"tx_id": "x"',
    '{"tx_id": "x"} {}',
    "{'a': 1}",
]
CITY_BOXES = [
    ("North", 10.0, 11.0, -0.5, 0.5, "XA", False),
    ("Edge", 11.0, 13.5, 0.0, 2.0, "XA", False),
    ("Żar", 12.0, 12.5, 1.0, 3.0, "XB", True),
    ("Null Bay", -1.0, 0.0, -1.0, 0.0, "XC", True),
]


class HostileTables:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def fill(self, tables: Tables) -> None:
        payments = [self._payment(f"p{i}") for i in range(500)] + [self._payment("")]
        payments += (
            self._burst("a", 40, 11) + self._burst("b", 900, 8) + self._chain(23)
        )
        events = [self._event(f"e{i}", self._pick(*payments)) for i in range(700)]
        tables.add("payments", self._with_copies(payments))
        tables.add("app_events", self._with_copies(events))
        tables.add("accounts", [self._account(user) for user in USERS[1:]])
        tables.add("city_boxes", CITY_BOXES)

        streamed_payments = [
            {**row, "tx_id": self._pick(row["tx_id"], "new" + row["tx_id"], "p7")}
            for row in payments
        ]
        tables.add(
            "payment_messages",
            self._messages(self._with_copies(streamed_payments), PAYMENT),
        )
        tables.add("app_event_messages", self._messages(events, APP_EVENT))
        tables.add(
            "alert_messages",
            self._messages([self._alert(row) for row in payments[200:]] * 2, ALERT),
        )
        points = (
            self._point(self._pick(*payments[:400], payments[500])) for _ in range(600)
        )
        tables.add(
            "alert_points",
            {(row["tx_id"], row["point_ts"]): row for row in points}.values(),
        )

        tables.add(
            "training_rows", [{"row_no": 3 * i, **self._cells()} for i in range(400)]
        )
        for i in range(8):
            tables.add(
                "dataset_lines", self._csv_file(f"f{i}.csv", first_line=1 if i else 2)
            )
        lines = (
            self._json({**self._payment("j"), "label": 1, "event_ts": at(1)}, DATASET)
            for _ in range(80)
        )
        tables.add(
            "dataset_lines",
            [("f.jsonl", i, text or "") for i, text in enumerate(lines, 1)],
        )
        tables.add("holdout_scores", self._scores())

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.9 else self._pick(*edge_cases)

    def _with_copies(self, rows: list[Values]) -> list[Values]:
        return rows + self._random.sample(rows, len(rows) // 10) + [rows[0]] * 30

    def _time(self) -> datetime:
        offset_seconds = 10 * self._random.randrange(100) + self._pick(
            0, 0, 0, 0, 0.000001, 5
        )
        return at(
            self._mostly(
                offset_seconds, 3_600, 3_600.000001, 43_199.999999, 43_200, 43_500
            )
        )

    def _payment(self, tx_id: str, **overrides) -> Values:
        amount = self._pick(
            5.0, 4.99, 50.0, 50.01, 45.0, 49.5, 49.51, 42.5, 40.0, 36.0, 0.01
        )
        return {
            "tx_id": tx_id,
            "sender_id": self._mostly(
                self._pick("a", "b", "b", "b", "c", "d"), None, *USERS
            ),
            "recipient_id": self._mostly(self._pick(*USERS[:6]), None, *USERS),
            "amount": self._mostly(amount, None, NAN, INF, 0.0, -1.0, -0.5),
            "currency": self._pick("PLN", "EUR", "", None),
            "device_id": self._pick(
                "d1", "d2", "unknown-1", "unknown-1", "Unknown-1", None
            ),
            "device_type": self._pick("ios", "web", None),
            "device_trusted": self._pick(True, False, False, None),
            "sender_ip": self._mostly(
                self._address(),
                None,
                "",
                "1.2.3",
                "1.2.3.4\n",
                " 1.2.3.4",
                "١.2.3.4",
                "1..2.3",
            ),
            "sender_lat": self._mostly(
                self._pick(10.0, 11.0, 12.25, 12.5, 0.0, -0.5),
                None,
                NAN,
                90.0,
                90.5,
                INF,
            ),
            "sender_lon": self._mostly(
                self._pick(0.0, 0.5, 1.0, 2.5, -0.25), None, NAN, -180.0, 181.0
            ),
            "sender_city": self._pick(
                "North", "North", "Żar", "Edge", "north", "", None
            ),
            "tx_ts": self._mostly(self._time(), None, self._time()),
            "is_fraud": self._mostly(self._pick(False, False, False, True), None),
            "fraud_type": self._pick(
                "", "", None, "none", "layering", "round_trip", "rapid_fire", "Layering"
            ),
            "sender_account_age_days": self._pick(1, 400, None),
            "sender_monthly_tx_count": self._pick(3, 50),
            "sender_avg_amount": self._pick(20.0, 0.0, -4.0, NAN, None),
            **self._signals(),
            **overrides,
        }

    def _address(self) -> str:
        prefix = self._pick(
            "10.0",
            "172.15",
            "172.16",
            "172.31",
            "172.32",
            "192.168",
            "127.0",
            "169.254",
            "0.1",
        )
        prefix = self._pick(
            prefix, prefix, "010.9", "223.1", "224.1", "8.256", "8.0008", "8.8"
        )
        return f"{prefix}.7.{self._pick('0', '1', '254', '255', '009')}"

    def _signals(self) -> Values:
        return {
            "pin_failures": self._pick(0, 2, 3, 4, None),
            "device_changed": self._pick(True, True, False, None),
            "is_offhours_login": self._pick(True, True, False, None),
            "session_duration_sec": self._pick(5, 300, None),
            "app_version": self._pick(None, *TEXTS),
        }

    def _burst(self, sender_id: str, start: int, size: int) -> list[Values]:
        overrides = {"sender_id": sender_id, "recipient_id": "f", "amount": 5.0}
        return [
            self._payment(f"{sender_id}{i}", tx_ts=at(start + 5 * i), **overrides)
            for i in range(size)
        ]

    def _chain(self, length: int) -> list[Values]:
        accounts = USERS[1:8] * length
        return [
            self._payment(
                f"hop{hop}",
                sender_id=accounts[hop],
                recipient_id=accounts[hop + 1],
                amount=round(9_000 * 0.9**hop, 2),
                tx_ts=at(5_000 + 100 * hop),
            )
            for hop in range(length)
        ]

    def _event(self, event_id: str, payment: Values) -> Values:
        event_signals = self._signals()
        delay = at(self._pick(0, 0, 1.5, 10, -10, 10.000001, -11)) - at(0)
        return {
            "event_id": event_id,
            "user_id": self._mostly(payment["sender_id"], None, "z"),
            "tx_id": self._mostly(payment["tx_id"], None, "orphan"),
            "event_ts": self._mostly((payment["tx_ts"] or at(0)) + delay, None),
            "new_device_id": self._pick(
                payment["device_id"], payment["device_id"], "", None
            ),
            **self._pick(
                event_signals, {name: payment[name] for name in event_signals}
            ),
        }

    def _account(self, user_id: str) -> Values:
        def make_device() -> Values | None:
            device = {
                "device_id": self._pick("d1", "d2", None),
                "trusted": self._pick(True, False, None),
            }
            return self._mostly(device, None)

        devices = {
            "devices": self._pick(
                None, [], *([make_device() for _ in range(3)] for _ in range(4))
            )
        }
        if user_id in USERS[1:8]:
            return {
                **mule(user_id),
                "avg_tx_amount": self._pick(80.0, NAN, None),
                **devices,
            }
        profile = {
            "account_age_days": self._pick(30, 31, 91, None),
            "avg_tx_amount": self._pick(500.0, NAN, 499.0),
        }
        return {
            "user_id": user_id,
            "monthly_tx_count": self._pick(30, 201),
            **profile,
            **devices,
        }

    def _alert(self, payment: Values) -> Values:
        return {
            **payment,
            "fraud_probability": self._pick(0.0, 0.87, 1),
            "predicted_fraud": self._pick(True, False),
        }

    def _point(self, payment: Values) -> Values:
        return {
            **payment,
            "point_ts": self._time(),
            "predicted_fraud": self._pick("true", "false", "True"),
            "fraud_type": payment["fraud_type"] or self._pick("none", ""),
            "fraud_probability": self._pick(0.25, NAN),
            "is_fraud": self._mostly(0, 1),
        }

    def _json(self, row: Values, schema: RecordSchema) -> str | None:
        fields = {field.wire_name: row.get(field.name) for field in schema}
        if "timestamp" in fields:
            fields["timestamp"] = self._mostly(
                fields["timestamp"], *INVALID_TIMESTAMPS, *ALTERNATE_FORMAT_TIMESTAMPS
            )
        field_to_corrupt = self._pick(*fields)
        fields[field_to_corrupt] = self._pick(
            fields[field_to_corrupt], self._pick(*WRONG_TYPE_VALUES)
        )
        fields.pop(self._mostly("nothing", *fields), None)
        fields["client"] = {"tx_id": "nested", "amount": 1.0, "note": "NaN"}
        shuffled = dict(self._random.sample(list(fields.items()), len(fields)))
        payload = json.dumps(
            shuffled, default=datetime.isoformat, ensure_ascii=self._pick(True, False)
        )
        return self._mostly(payload, *[f" \n{payload}\t"] * 10, *INVALID_JSON_OBJECTS)

    def _messages(self, rows: list[Values], schema: RecordSchema) -> list[tuple]:
        offsets = self._random.sample(range(10 * len(rows)), len(rows))
        return [
            (
                offset,
                offset % 3,
                self._time(),
                self._pick("a", "b", "", None),
                self._json(row, schema),
            )
            for offset, row in zip(offsets, rows)
        ]

    def _cells(self) -> Values:
        def make_cell(data_type: str) -> str | None:
            if data_type == "timestamp":
                return self._mostly(
                    self._time().isoformat(),
                    None,
                    *INVALID_TIMESTAMPS,
                    *ALTERNATE_FORMAT_TIMESTAMPS,
                )
            return self._mostly(
                self._pick(
                    *{"string": TEXTS[:5], "boolean": FLAG_CELLS}.get(
                        data_type, NUMBER_CELLS
                    )
                ),
                None,
            )

        return {
            **{field.name: make_cell(field.kind) for field in DATASET},
            "tx_id": self._mostly(f"t{self._random.randrange(300)}", None, ""),
            "sender_id": self._mostly(self._pick(*USERS), None),
            "recipient_id": self._mostly(self._pick(*USERS), None),
            "amount": self._mostly(
                str(self._random.randrange(1, 90) / 4), None, "0", *NUMBER_CELLS
            ),
            "label": self._mostly(self._pick(*LABEL_CELLS), None),
            "currency": self._pick("PLN", "EUR", None),
            "device_type": None,
            "sender_monthly_tx_count": self._pick("0.1", None),
            "session_duration_sec": "n/a",
        }

    def _csv_file(self, file_name: str, first_line: int) -> list[tuple]:
        def to_csv_line(cells: list) -> str:
            buffer = io.StringIO()
            csv.writer(
                buffer,
                quoting=self._mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
                lineterminator="",
            ).writerow(cells)
            return buffer.getvalue()

        column_mapping = {field.wire_name: field.name for field in DATASET} | {
            "target": "label",
            "fraud_label": "label",
        }
        header = self._random.choices(list(column_mapping), k=self._pick(3, 12, 40))
        lines = [to_csv_line(header)]
        for _ in range(30):
            cells = [self._cells()[column_mapping[column]] for column in header]
            lines.append(
                self._mostly(
                    to_csv_line(cells),
                    "",
                    lines[0],
                    to_csv_line(cells[1:]),
                    to_csv_line([*cells, ""]),
                )
            )
        return [
            (file_name, line_number, text)
            for line_number, text in enumerate(lines, first_line)
        ]

    def _scores(self) -> list[tuple]:
        labels_by_model = {
            "tied": (0, 1),
            "twin": (0, 0, 1, 2),
            "only_fraud": (1,),
            "only_normal": (0,),
            "unusable": (-1,),
        }
        return [
            (
                f"s{i}",
                model,
                self._pick(*labels),
                self._mostly(self._random.randrange(21) / 20, 0.87, NAN, 1.5),
            )
            for model, labels in labels_by_model.items()
            for i in range(80)
        ]
