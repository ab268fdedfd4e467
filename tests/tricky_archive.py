"""Generate a small test archive with a high proportion of edge cases.

All rows are synthetic, including the deliberately malformed payloads. Keys have low cardinality
and are skewed toward one hot key. Timestamps are coarse-grained, so ties and gaps of exactly a
minute or an hour are frequent, as are gaps one microsecond shorter or longer.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import START, at

USERS = [1001, 1001, 1001, 2, 3, -4, 123, 2**63 - 1]
ORDERS = [123, 123, 123, 7, 8, 2, -9, 2**63 - 1]
NAMES = [
    None,
    "",
    " ",
    "Kipo",
    "kipo",
    "Kipo ",
    "null",
    "007",
    'a,"b"\\',
    "x\r\ny",
    "é",
    "e\u0301",
]
WORDS = ["a", "a", "a", "", "A", " a", "b", "😀"]
OPS = "rcccuuudU"
READINGS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-2-28 10:00:00",
    "2024-02-29 07:59:59",
]
BAD_JSON = [None, "", "null", "42", "[{}]", "{'id':1}", '{"id":1', '{"id":1} x']
BAD_LINES = [
    "",
    ",",
    "x,y,z",
    " 1,2,3",
    "1;2;3",
    "1,2.0,3",
    "1,9223372036854775808,3",
    "1,-1,3",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_USER_TYPE = pa.struct({"id": pa.int64(), "name": pa.string()})
_HEADER_TYPE = pa.struct({"name": pa.string(), "content": pa.binary()})
_LINE_SCHEMA = {
    "line_id": pa.int64(),
    "arrived_at": _TIMESTAMP_TYPE,
    "line": pa.string(),
}
_TOPIC_SCHEMA = {
    "record_id": pa.int64(),
    "topic_partition": pa.int32(),
    "topic_offset": pa.int64(),
    "rowtime": _TIMESTAMP_TYPE,
    "arrived_at": _TIMESTAMP_TYPE,
    "record_key": pa.string(),
    "headers": pa.list_(_HEADER_TYPE),
    "payload": pa.string(),
}
_CHANGE_SCHEMA = {
    "change_id": pa.int64(),
    "arrived_at": _TIMESTAMP_TYPE,
    "op": pa.string(),
    "old_row": _USER_TYPE,
    "new_row": _USER_TYPE,
    "changed_local": pa.string(),
}


def write_archive(output_dir, n_rows, seed=0):
    generator = _ArchiveGenerator(n_rows, seed)
    tables = {
        "user_behavior": (_TOPIC_SCHEMA, generator.topic(generator.behavior)),
        "order_info": (_TOPIC_SCHEMA, generator.topic(generator.order_record)),
        "order_feed": (_TOPIC_SCHEMA, generator.topic(generator.order_line)),
        "user_info": (_CHANGE_SCHEMA, generator.changes()),
        "link_lines": (_LINE_SCHEMA, generator.lines(generator.link)),
        "fact_lines": (_LINE_SCHEMA, generator.lines(generator.fact)),
        "left_words": (_LINE_SCHEMA, generator.lines(generator.words)),
        "right_words": (_LINE_SCHEMA, generator.lines(generator.words)),
        "left_times": (_LINE_SCHEMA, generator.lines(generator.reading)),
        "right_times": (_LINE_SCHEMA, generator.lines(generator.reading)),
        "user_directory": (
            _USER_TYPE,
            [(1, ""), (None, "Kipo"), (5, "untouched")][:n_rows],
        ),
    }
    for name, (fields, rows) in tables.items():
        schema = pa.schema(fields)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _ArchiveGenerator:
    def __init__(self, n_rows, seed):
        self._n_rows = n_rows
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def topic(self, make_payload):
        rows = []
        for offset, record_id in enumerate(self._ids()):
            arrived_at = self._arrival()
            rowtime = self._event_time(arrived_at)
            partition = self._pick([0, 0, 0, 1])
            payload = make_payload(rowtime)
            if rows and self._random.random() < 0.25:
                _, partition, _, rowtime, original_arrival, _, _, payload = self._pick(
                    rows[-3:]
                )
                arrived_at = original_arrival + timedelta(
                    seconds=self._pick([0, 40, 59.999999, 60])
                )
            key = self._pick([None, "k"])
            headers = self._headers()
            rows.append(
                (
                    record_id,
                    partition,
                    offset,
                    rowtime,
                    arrived_at,
                    key,
                    headers,
                    payload,
                )
            )
        return rows

    def lines(self, make_line):
        arrivals = [(line_id, self._arrival()) for line_id in self._ids()]
        return [
            (line_id, arrived_at, make_line(self._event_time(arrived_at)))
            for line_id, arrived_at in arrivals
        ]

    def changes(self):
        rows = [
            (
                change_id,
                self._arrival(),
                self._pick(OPS),
                self._user(),
                self._user(),
                self._clock(),
            )
            for change_id in self._ids()[::2]
        ]
        return rows + rows[::5]

    def behavior(self, _event_time):
        return self._json(
            name=self._pick(NAMES), id=self._json_id(USERS), aptime=self._clock()
        )

    def order_record(self, _event_time):
        return self._json(
            orderName=self._pick([*NAMES[:4], 4711]), id=self._json_id(ORDERS[:-2])
        )

    def order_line(self, event_time):
        line = self._line(
            self._pick(ORDERS), _to_epoch_ms(event_time), self._pick("123")
        )
        return self._pick([None] + 20 * [line])

    def link(self, _event_time):
        return self._line(self._pick([*USERS, 99]), self._pick(ORDERS))

    def fact(self, _event_time):
        return self._line(self._pick(USERS), self._pick(WORDS))

    def reading(self, event_time):
        return self._line(
            self._pick(WORDS),
            self._pick(
                [_to_epoch_ms(event_time)] * 20 + [0, _to_epoch_ms(event_time) // 1000]
            ),
        )

    def words(self, _event_time):
        return ",".join(self._random.choices(WORDS, k=self._pick(range(4))))

    def _ids(self):
        return self._random.sample(range(-self._n_rows, 2 * self._n_rows), self._n_rows)

    def _arrival(self):
        hour = self._pick([23, 24, 24, 25, 49])
        jitter = self._pick([0, 0, 0, 1e-6, -1e-6, 2])
        return at(3600 * hour + 20 * self._pick(range(-12, 12)) + jitter)

    def _event_time(self, arrived_at):
        return arrived_at - timedelta(
            seconds=self._pick([0, 0, 0, -1, 1, 2, 4, 6, 20, 7200])
        )

    def _clock(self):
        return self._pick(READINGS)

    def _user(self):
        user = {"id": self._pick([*USERS, None]), "name": self._pick(NAMES)}
        return self._pick([None] + 9 * [user])

    def _headers(self):
        names = ["client", "Client", "hop", None]
        values = [b"web", b"\x00\xff", b"", None]
        entries = [None] + [
            {"name": self._pick(names), "content": value} for value in values
        ]
        return self._pick(
            [None, *(self._random.choices(entries, k=k) for k in range(4))]
        )

    def _json_id(self, ids):
        id_value = self._pick(ids)
        return self._pick(
            [id_value] * 12 + [f"{id_value:+06}", None, 1.5, "u7", 2**63, [id_value]]
        )

    def _json(self, **fields):
        payload = json.dumps(
            fields, separators=(",", ":"), ensure_ascii=self._pick([True, False])
        )
        return self._pick(BAD_JSON) if self._random.random() < 0.1 else payload

    def _line(self, *fields):
        line = ",".join(map(str, fields)) + self._pick(["", "", "", ",,", ",extra"])
        return self._pick(BAD_LINES) if self._random.random() < 0.1 else line


def _to_epoch_ms(timestamp):
    return (timestamp - START.replace(year=1970, month=1, day=1)) // timedelta(
        milliseconds=1
    )
