"""Generate a small dataset in which nearly every record is an edge case.

All data, including the corrupted payloads, is synthetic. Ids and log positions are sampled from
small ranges, so ties, replays that differ from their original, cycles and skew toward one hot key
are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 3, tzinfo=UTC)
START_MS = 1_740_960_000_000
HALF_HOUR_MS = 1_800_000
DAY_MS = 86_400_000

TIMESTAMP = pa.timestamp("us", tz="UTC")
MONEY = pa.decimal128(12, 2)
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()


def struct(**fields: pa.DataType) -> pa.StructType:
    return pa.struct(list(fields.items()))


LOG = struct(
    log_offset=LONG, captured_at=TIMESTAMP, channel=TEXT, record_key=TEXT, payload=TEXT
)
STUDENT = struct(
    id=LONG,
    name=TEXT,
    mobile=TEXT,
    stage=TEXT,
    origin=TEXT,
    intent=INT,
    admin_id=LONG,
    merged_into=LONG,
    budget=MONEY,
    birth_date=pa.date32(),
)
FOLLOW = struct(
    id=LONG,
    student_id=LONG,
    admin_id=LONG,
    medium=TEXT,
    duration_s=INT,
    note=TEXT,
    next_at=pa.timestamp("us"),
)
ORDER = struct(
    id=LONG,
    trade_no=TEXT,
    student_id=LONG,
    status=TEXT,
    amount=MONEY,
    fee_rate=pa.decimal128(20, 10),
    credit_bytes=pa.binary(),
    rebate_text=TEXT,
    voucher=pa.binary(),
    is_gift=pa.bool_(),
    due_date=pa.date32(),
    created_at=pa.timestamp("us"),
    paid_at=TIMESTAMP,
    payer=struct(name=TEXT, wallet=struct(badge=pa.binary(), balance=MONEY)),
    instalments=pa.list_(MONEY),
    courses=pa.list_(struct(subject=TEXT, lessons=INT, price=MONEY)),
    discounts=pa.map_(INT, MONEY),
)

KEY_RULES = [
    ("crm_student", "student_", "id"),
    ("crm_follow", "student_", "student_id"),
    ("crm_order", "order_", "trade_no"),
    ("priced", "price_", "amount"),
]
CAPTURE_RULES = [
    (9, "main", "crm", r"crm\.crm_.*|crm\.priced", "not-the-topic"),
    (2, "main", "crm", r"crm\.crm_student", "changes-main"),
    (3, "legacy", "crm", r"crm\.crm_(student|order)", "changes-legacy"),
    (4, "dev", "other", r"(?i)OTHER\..*", "changes-legacy"),
    (5, "dev", "crm", r"crm\.", "changes-dev"),
]
CATALOG = [
    ("crm_student", "id", "integer", None, None, None),
    ("crm_student", "student_id", "integer", None, None, "crm_student"),
    ("crm_student", "amount", "decimal", 65, 18, None),
    ("crm_student", "note", "timestamp", None, None, None),
    ("crm_student", "extra", "date", None, None, None),
    ("crm_follow", "student_id", "integer", None, None, "crm_student"),
    ("crm_follow", "trade_no", "text", None, None, "crm_order"),
    ("crm_follow", "amount", "decimal", 8, -2, None),
    ("crm_follow", "note", "bytes", None, None, None),
    ("crm_follow", "extra", "datetime", None, None, None),
    ("crm_order", "student_id", "integer", None, None, "crm_follow"),
    ("crm_order", "amount", "decimal", 12, 2, None),
    ("crm_order", "note", "double", None, None, None),
    ("crm_order", "extra", "boolean", None, None, None),
    ("priced", "amount", "decimal", None, None, None),
    ("priced", "odd name.1", "geometry", None, None, None),
    ("never/seen", "id", "integer", None, None, None),
]

TEXTS = [
    "",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "🙂",
    "￮",
    "null",
    'say "hi"\\',
    "line\nbreak\x1f",
    '{"id":1,"x":null}',
    ',"a":null}',
    "1.50, 2e3]",
]
VALUES = [
    *TEXTS,
    None,
    True,
    False,
    "true",
    0,
    -7,
    7,
    "7",
    3.25,
    2932896,
    2932897,
    -62135596800001,
    10**20,
    10**45 + 1,
    [],
    {},
    [1, None, 0.5, {"gone": None}],
    {"z": None, "amount": "BOI=", "point": {"x": 1.5, "y": None}},
    "AP8Q",
    "2025-03-08T04:42:30Z",
    "2025-03-08T04:42:30.123456789Z",
    "2025-02-30T04:42:30Z",
]
EDGE_CASE_DATETIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime.min,
    datetime.max,
]
ENCODED_DECIMALS = [
    "BOI=",
    "+x4=",
    "AA==",
    "AIA=",
    "////",
    "gAAAAAAAAAA=",
    "f" + "/" * 39,
    "1234",
]
INVALID_ENCODED_DECIMALS = [
    1234,
    True,
    "",
    "?",
    "12.50",
    "BOI",
    "====",
    None,
    {"scale": 2},
]
NON_ENVELOPE_PAYLOADS = [
    None,
    "null",
    " null",
    "",
    " ",
    "[1,2]",
    "[{}]",
    "413",
    '"{}"',
    "{",
    "坏数据 7",
]
IMAGELESS_PAYLOADS = [
    "{}",
    '{"op":"u"}',
    '{"ts_ms":"abc"}',
    '{"ts_ms":"007"}',
    '{"ts_ms":0,"source":{"ts_ms":99}}',
    '{"ts_ms":0,"source":{"ts_ms":"n/a"}}',
    '{"ts_ms":9223372036854775808}',
    '{"source":{"file":""}}',
    '{"source":{"file":"","pos":0}}',
    '{"source":{"db":7,"table":true}}',
]


class RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.93 else self.choice(edge_cases)

    def some_id(self) -> int:
        return 1 if self.random() < 0.35 else self.randrange(2, 25)

    def offsets(self, count: int) -> list[int]:
        return self.sample(range(-count, 3 * count), count)

    def captured_at(self) -> datetime:
        return START + timedelta(
            days=self.choice([0, 5, 6, 7, 9, 20, 21, 27]),
            minutes=15 * self.choice([0, 1, 3, 4, 7, 10, 95]),
            microseconds=self.mostly(0, 1, -1),
        )

    def commit_ms(self) -> int | None:
        day = self.choice([0, 1, 13, 14, 21])
        ts_ms = START_MS + day * DAY_MS + self.randrange(6) * HALF_HOUR_MS
        return self.mostly(
            ts_ms + self.choice([0, 0, 1, -1]), None, 0, -5, 253402300800000
        )

    def source(self, table: str) -> dict:
        binlog_file = self.choice(["bin.999999", "bin.1000000", "a.b.0999999", "bin.7"])
        return {
            "db": self.mostly("crm", "other", "CRM", "", None),
            "table": self.mostly(
                table, "CRM_STUDENT", "学生/1", "007", "x" * 300, "", None
            ),
            "file": self.mostly(
                binlog_file, "123", "bin.", "bin.x", "bin.-2", "bin.+3", None
            ),
            "pos": self.mostly(self.randrange(8), -1, 2**63 - 1, None),
            "row": self.mostly(self.randrange(2), None),
            "ts_ms": self.commit_ms(),
        }

    def change(self, make_image) -> dict:
        op = self.mostly(self.choice("ccuuuudr"), "x", "C", "", None)
        before = self.mostly(
            make_image() if op in ("u", "d") else None, make_image(), None
        )
        after = self.mostly(None if op == "d" else make_image(), make_image(), None)
        return {"before": before, "after": after, "op": op}

    def json_image(self) -> dict:
        row_id = self.some_id()
        image = {
            "id": self.mostly(row_id, str(row_id), "", 2**64 - 1, None),
            "student_id": self.mostly(self.some_id(), "1", 99, None),
            "trade_no": self.mostly(f"T-{self.randrange(60)}", "t-1", "null", 3, None),
            "amount": self.choice(ENCODED_DECIMALS + INVALID_ENCODED_DECIMALS),
            "note": self.choice(VALUES),
            self.mostly("extra", "ID", "odd name.1", "名"): self.choice(VALUES),
        }
        return {name: value for name, value in image.items() if self.random() < 0.95}

    def payload(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(NON_ENVELOPE_PAYLOADS + IMAGELESS_PAYLOADS)
        table = self.choice(
            ["crm_student"] * 3 + ["crm_follow", "crm_order", "student", "priced"]
        )
        source = self.source(table)
        source["pos"] = self.mostly(source["pos"], "3", " 3", 2**63, 2.5)
        gtid = f"{self.choice('aA')}:{self.randrange(300)}"
        source["gtid"] = self.mostly(
            gtid, ":1", "a:b:1", "a:007", "a:" + "9" * 18, "a:-1", None
        )
        change = self.change(self.json_image)
        envelope = {
            "before": self.mostly(change["before"], 5, "", [], {}),
            "after": self.mostly(change["after"], 5, '{"id":1}', [{"id": 1}], {}),
            "source": self.mostly(source, json.dumps(source), [], {}, None),
            "op": change["op"],
            "ts_ms": self.mostly(START_MS, "abc", "12", 0, None),
            **self.mostly(
                {"transaction": None}, {"table": "crm_order"}, {"transaction": {}}
            ),
        }
        text = json.dumps(
            envelope,
            ensure_ascii=self.mostly(False, True),
            separators=self.mostly((",", ":"), (", ", " : ")),
            indent=self.mostly(None, 1),
        )
        reformatted = (text.replace("/", "\\/"), text.replace('"note":', '"note": '))
        return self.mostly(
            text, text[: len(text) // 2], text[:-1], "WARN " + text, *reformatted
        )

    def typed_value(self, data_type: pa.DataType):
        if self.random() < 0.15:
            return None
        if pa.types.is_struct(data_type):
            return {field.name: self.typed_value(field.type) for field in data_type}
        if pa.types.is_map(data_type):
            keys = self.sample([10, 2, -1], self.randrange(4))
            return [(key, self.typed_value(data_type.item_type)) for key in keys]
        if pa.types.is_list(data_type):
            return [
                self.typed_value(data_type.value_type) for _ in range(self.randrange(3))
            ]
        if pa.types.is_decimal(data_type):
            unscaled = self.choice(
                [0, 1, 127, 128, 129, 1250, 10**data_type.precision - 1]
            )
            return Decimal(unscaled * self.choice([1, -1])).scaleb(-data_type.scale)
        if pa.types.is_timestamp(data_type):
            timestamp = self.choice(EDGE_CASE_DATETIMES)
            tz = UTC if data_type.tz else None
            return timestamp.replace(
                microsecond=self.choice([0, 500_000, 999_999, 10]), tzinfo=tz
            )
        return self.choice(
            {
                TEXT: TEXTS,
                INT: [0, 3, -(2**31)],
                LONG: [self.some_id(), self.some_id(), 2**63 - 1],
                pa.bool_(): [True, False],
                pa.date32(): [timestamp.date() for timestamp in EDGE_CASE_DATETIMES],
                pa.binary(): [
                    b"",
                    b"\0",
                    b"\xff",
                    *(self.randbytes(n) for n in (8, 9, 27, 100)),
                ],
            }[data_type]
        )

    def typed_image(self, row_type: pa.StructType) -> dict:
        image = {field.name: self.typed_value(field.type) for field in row_type}
        rebates = [
            "1.5E+3",
            "2.00e-8",
            "+007.5",
            ".5",
            "5.",
            "-0.0",
            "0e9",
            ".",
            "1e100",
        ]
        return image | {
            "id": self.mostly(self.some_id(), -(2**63), self.randrange(25, 90), None),
            "rebate_text": self.choice(
                [*rebates, "1,5", "", "-12.340", "1\n", "٣", None]
            ),
            "status": self.choice(["paid", "Paid", "unknown", None]),
        }


def typed_record_type(row_type: pa.StructType) -> pa.StructType:
    return struct(
        log_offset=LONG,
        captured_at=TIMESTAMP,
        op=TEXT,
        ts_ms=LONG,
        source=struct(db=TEXT, table=TEXT, file=TEXT, pos=LONG, row=INT, ts_ms=LONG),
        before=row_type,
        after=row_type,
        txn=struct(id=TEXT, total_order=LONG),
    )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = RandomDataGenerator(seed)

    def write_table(name: str, row_type: pa.StructType, rows: list) -> None:
        table = pa.Table.from_struct_array(pa.array(rows, row_type))
        pq.write_table(table, output_dir / f"{name}.parquet")

    log_offsets = rng.offsets(1500)
    payloads = [rng.payload() for _ in range(1200)]
    channels = [
        "crm.crm_student",
        "crm.crm_student",
        "CRM.crm_student",
        "",
        "rare",
        None,
    ]
    log_rows = [
        (
            offset,
            rng.captured_at(),
            rng.mostly(rng.choice(channels), *"abcdefgh"),
            rng.mostly(f'{{"id":{rng.some_id()}}}', None),
            rng.choice(payloads),
        )
        for offset in log_offsets
    ]
    write_table("change_log", LOG, log_rows)

    for table_index, (name, row_type) in enumerate(
        {"student": STUDENT, "follow": FOLLOW, "order": ORDER}.items()
    ):
        records = [
            {
                "log_offset": 3 * offset + table_index,
                "captured_at": rng.captured_at(),
                "ts_ms": rng.choice([START_MS, 0, None]),
                "source": rng.mostly(rng.source(f"crm_{name}"), {}, None),
                "txn": rng.choice([None, {}, {"id": "a:1", "total_order": 1}]),
                **rng.change(lambda row_type=row_type: rng.typed_image(row_type)),
            }
            for offset in rng.offsets(400)
        ]
        write_table(f"{name}_changes", typed_record_type(row_type), records)

    snapshot = [rng.typed_image(STUDENT) | {"id": rng.randrange(60)} for _ in range(60)]
    snapshot.append({"name": "no id"})
    replica = rng.choices(snapshot, k=60)
    write_table(
        "student_snapshot",
        struct(read_no=LONG, image=STUDENT),
        list(enumerate(snapshot)),
    )
    write_table(
        "student_replica", struct(load_no=LONG, image=STUDENT), list(enumerate(replica))
    )

    receipts = [
        (
            receipt_no,
            rng.mostly(rng.choice(log_offsets), 10**9, None),
            rng.mostly(0, 1),
            None,
        )
        for receipt_no in range(1200)
    ]
    ack_rng = RandomDataGenerator(seed + 1)
    receipts = [
        (*receipt[:3], ack_rng.mostly(ack_rng.captured_at(), None))
        for receipt in receipts
    ]
    write_table(
        "delivery_receipts",
        struct(receipt_no=LONG, log_offset=LONG, partition_no=INT, acked_at=TIMESTAMP),
        receipts + rng.choices(receipts, k=100),
    )

    write_table(
        "key_rules", struct(table_name=TEXT, key_prefix=TEXT, key_field=TEXT), KEY_RULES
    )
    write_table(
        "capture_rules",
        struct(
            rule_no=LONG, profile=TEXT, db_name=TEXT, table_pattern=TEXT, topic=TEXT
        ),
        CAPTURE_RULES,
    )
    write_table(
        "column_catalog",
        struct(
            table_name=TEXT,
            column_name=TEXT,
            data_type=TEXT,
            num_precision=INT,
            num_scale=INT,
            parent_table=TEXT,
        ),
        CATALOG,
    )
