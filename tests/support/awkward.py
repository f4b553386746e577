"""Generate small versions of all tables with many edge cases. All rows are synthetic."""

import json
import math
import random
from pathlib import Path

from floodsift.schemas import MODEL_FEATURE_NAMES, MODEL_FEATURES, TCP_FLAGS
from tests.support.tables import timestamp_at, make_packet, write_tables

NAN, INF = math.nan, math.inf

ADDRESSES = [
    *(
        "10.0.0.2",
        "10.0.0.20",
        "10.0.0.31",
        "10.0.0.32",
        "10.0.0.15",
        "192.168.1.1",
        "255.255.255.255",
        "0.0.0.0",
    ),
    *(
        " 10.0.0.20 ",
        "LocalHost",
        "010.0.0.2",
        "10.0.0",
        "10.0.0.256",
        "10.0.0.2.",
        "10.0.0.٢",
        "",
        "\t",
        "host",
    ),
    *(
        "2001:db8::1",
        "2001:DB8:0:0:0:0:0:1",
        "2001:db8::",
        "2001:db9::",
        "::",
        "::1",
        "::ffff:10.0.0.2",
        "::10.0.0.2",
    ),
    *(
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "1:2:3:4:5:6:10.0.0.2",
        "1:2:3:4:5:6:7:10.0.0.2",
    ),
    *(
        "2001:db8::1::2",
        ":1",
        "1:",
        ":::",
        "fe80::1%eth0",
        "2001:db8::12345",
        "::ffff:10.0.0.02",
        "10.0.0.2::",
        "ffff::",
    ),
]

SUBNET_LISTS = [
    None,
    "",
    " 10.0.0.19/28 ,,\t10.0.0.16/28, 10.0.0.20, 10.0.0.16/30,127.0.0.0/8 ",
    "192.168.1.77/255.255.255.0, 172.16.0.0/0.0.255.255, 9.9.9.9/255.255.255.255, 8.8.8.8/255.0.255.0, 11.0.0.0/008",
    "2001:DB8::ff/32,::ffff:10.0.0.0/121,::1,ffff::/15, 1:2:3:4:5:6:7::/127, 255.255.255.254/31, 128.0.0.0/3",
    "localhost, 10.0.0.0/33, ::/129, 10.0.0.0/, /8, 10.0.0.0/8/8, 10.0.0.0 /8, 10.0.0.0/+8, ::/255.0.0.0",
    "10.0.0.0/99999999999999999999, 10.0.0.0/٨, 10.0.0.0/8\n9",
]

NUMERIC_STRINGS = [
    "7",
    " -7 ",
    "+7",
    "007",
    ".5",
    "1.e-3",
    "5.",
    " 2　",
    "1e999",
    "-Infinity",
    "+inf",
    "iNf",
]
NON_NUMERIC_STRINGS = [
    "",
    " ",
    "NaN",
    " nan ",
    "-nan",
    "7d",
    "1f",
    "0x1F",
    "1_0",
    "1 2",
    "٣",
    "e5",
    ".",
    "+",
    "infinit",
    "\x017",
]


def _packets(rng: random.Random) -> list[dict]:
    endpoints = [
        ("10.0.0.20", 80),
        ("10.0.0.20", 81),
        ("7.7.7.7", 5),
        (None, None),
        ("0.0.0.0", 0),
        (" 2001:db8::1", 80),
    ]
    rows, seq, seconds = [], -50, 0.0
    for _ in range(1500):
        seq += rng.choice([1, 1, 1, 7, 10**9])
        seconds += rng.choice([0, 0, 0.000001, 0.25, 1, 5, 10])
        sender = rng.choice(endpoints)
        receiver = rng.choice(endpoints)
        if rng.random() < 0.25:
            sender = receiver = ("10.0.0.2", rng.randrange(40))
        elif rng.random() < 0.4:
            sender, receiver = endpoints[2], endpoints[0]
        row = make_packet(
            seq, seconds - rng.choice([0] * 12 + [3, 120, 121, 500]), sender, receiver
        ) | {
            "protocol": rng.choice(["TCP"] * 5 + [None, "tcp", "UDP"]),
            "length": rng.choice([None, 0, 60, 1500, 2**31 - 1]),
            "header_length": rng.choice([None, 20, 52]),
            "tcp_flags": rng.choice(
                [None]
                + [{flag: rng.choice([True, True, False, None]) for flag in TCP_FLAGS}]
                * 5
            ),
            "tcp_window": rng.choice([None, None, 0, rng.randrange(65536)]),
        }
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    client, server = ("1.1.1.1", 1), ("2.2.2.2", 2)
    time_offsets = [0, 120, 240.000001, 480.000001, 0.5, 480.5, 360.000001]
    rows += [
        make_packet(seq + 1 + index, seconds + offset, client, server)
        for index, offset in enumerate(time_offsets)
    ]
    rows += [
        make_packet(
            seq + 100 + index, seconds + 600, (f"3.3.3.{index}", 1), server, "syn"
        )
        for index in range(60)
    ]
    rng.shuffle(rows)
    return rows


def _generate_frames(rng: random.Random) -> list[dict]:
    def random_ports() -> dict:
        return {"sport": rng.choice([None, 1, 2]), "dport": rng.choice([None, 1, 2])}

    hosts = [None, "10.0.0.20", "7.7.7.7"]
    return [
        {
            "frame_no": 3 * index,
            "ts": timestamp_at(index - rng.choice([0, 0, 0, 50.5])),
            "ether_type": rng.choice([None, "IPv4", "ARP"]),
            "wire_length": rng.randrange(1500),
            "ip": rng.choice(
                [None]
                + [
                    {
                        "src": rng.choice(hosts),
                        "dst": rng.choice(hosts),
                        "ihl": rng.choice([None, 6]),
                    }
                ]
                * 4
            ),
            "tcp": rng.choice(
                [
                    None,
                    {},
                    random_ports()
                    | {
                        "dataofs": 8,
                        "flags": rng.choice(["", "SA", "sa", "FRPUEC"]),
                        "window_size": index % 3,
                    },
                ]
            ),
            "udp": rng.choice([None, random_ports()]),
            "icmp_type": rng.choice([None, 0]),
        }
        for index in range(300)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def random_packet_lengths():
        return rng.choice([None, [], [None], [60, None, 1500], [2**31 - 1] * 3])

    def random_inter_arrival_times():
        return rng.choice(
            [
                None,
                [],
                [5.0],
                [1.0, None, 4.0, -2.5],
                [1.0, NAN],
                [INF, 1.0],
                [-INF, 1.0],
                [1e9 + 0.5] * 7,
            ]
        )

    count_columns = [
        "total_fwd_packets",
        "total_bwd_packets",
        "bwd_header_length",
        "urg_flag_count",
        "ack_flag_count",
    ]
    return [{"snapshot_id": -1}] + [
        {
            "snapshot_id": index,
            "dst_ip": rng.choice([None, *ADDRESSES]),
            "duration_seconds": rng.choice([None, 0.0, -1.0, 2.5, NAN, INF, 5e-324]),
            **{
                name: random_packet_lengths()
                for name in ("fwd_packet_lengths", "bwd_packet_lengths")
            },
            **{
                name: random_inter_arrival_times()
                for name in ("fwd_iats_us", "bwd_iats_us", "flow_iats_us")
            },
            **{
                name: rng.choice([None, -1, 0, 9])
                for name in [*count_columns, "init_win_bytes_fwd", "init_win_bytes_bwd"]
            },
        }
        for index in range(200)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    notes = [
        "plain",
        '"a, b"',
        '"say ""hi"", twice"',
        'mid"quote',
        '"closed"then',
        '""',
        "café",
        " NaN",
    ]
    labels = [
        "BENIGN",
        " benign ",
        "",
        " ",
        "NaN",
        "SYN Flood",
        '"UDP, Flood"',
        "Benign-ish",
        "inondé",
    ]

    def random_data_lines(column_count: int, row_count: int) -> list[str]:
        lines = []
        for _ in range(row_count):
            numbers = [
                rng.choice(
                    NUMERIC_STRINGS
                    + NON_NUMERIC_STRINGS
                    + [str(rng.randrange(100))] * 20
                )
                for _ in range(column_count - 2)
            ]
            cells = [*numbers, rng.choice(notes), rng.choice(labels)]
            output_cells = rng.choice(
                [cells] * 6
                + [
                    cells[:2],
                    [*cells, ""],
                    [],
                    [" "],
                    [*numbers, '"never, closed, at all'],
                ]
            )
            lines += [",".join(output_cells)] * rng.choice([1, 1, 2])
        return lines

    files = {
        "a/one.csv": [
            "",
            ' Flow ID,Rate/s , rate/s,"Size, max",Size,Size,Note, Label',
            *random_data_lines(8, 60),
        ],
        "a/b c/one.csv": [
            "Size,Old Label,Timestamp,,Note,Attack label",
            *random_data_lines(6, 40),
        ],
        "50%+.csv": ["Label,Rate/s,Note,LABEL 2", *random_data_lines(4, 20)],
        "unlabeled.csv": ["Index,Size,Note,Class", *random_data_lines(4, 20)],
        "typed.csv": [
            "whole,gappy,huge,blank,Label",
            f"1,1,{'9' * 400},,BENIGN",
            " +2 ,,3,nan,x",
            '"3",2,4, ,x',
        ],
        "header only.csv": ["Lonely,Label"],
        "blank.csv": ["", ""],
    }
    encoded = {path: [line.encode() for line in lines] for path, lines in files.items()}
    encoded["latin.csv"] = [
        "Débit,Label".encode(),
        b"\xa01,inond\xe9",
        b"2,BENIGN\x85",
        "3,é".encode(),
    ]
    rows = [
        {"file_path": path, "line_no": 30_000 * index + 1, "line_bytes": line}
        for path, lines in encoded.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_labeled_flows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(240):
        label, base, is_rare = rng.randrange(2), rng.gauss(0, 1), rng.random() < 0.1
        row = {
            name: rng.choice(
                [rng.uniform(-5, 100 + 900 * label)] * 12 + [None, NAN, INF, -INF, 0.0]
            )
            for name in MODEL_FEATURES
        }
        row |= {
            "empty": rng.choice([None, NAN, INF]),
            "constant": rng.choice([0.0, -0.0, None]),
            "base": base,
            "mirror": rng.choice([-3 * base + rng.gauss(0, 0.1)] * 5 + [None]),
            "crowded": 1e15 + round(base * 100),
            "tiny": rng.choice([-1, 1]) * 10.0 ** -rng.randrange(100),
            "original": (original := rng.choice([None, 0.0, 1.5, INF, -INF])),
            "copy": NAN if original is None else original or -0.0,
            "flat_when_rare": 0.1 if is_rare else base,
            "also_flat_when_rare": 0.7 if is_rare else None,
            "far_when_rare": 1e9 + base if is_rare else rng.random(),
            "only_when_rare": base if is_rare else None,
            "lone": None,
            "attack_type": rng.choice([None, "SYN Flood" if label else "BENIGN"]),
            "label": label,
        }
        duplicate = row | {
            "empty": row["empty"] if row["empty"] == INF else NAN,
            "attack_type": "twin",
        }
        rows += rng.choice(
            [[row], [row], [row, duplicate, row], [row, row | {"label": 1 - label}]]
        )
    rows.append(
        rows[0] | {"lone": 4.0, "flat_when_rare": None, "also_flat_when_rare": 0.9}
    )
    return [
        {"row_id": 3 * (len(rows) - index) - 101} | row
        for index, row in enumerate(rows)
    ]


def _format_json_object(fields: list[tuple[str, str]]) -> str:
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"


def _corrupt_fields(
    rng: random.Random, fields: list[tuple[str, str]]
) -> list[tuple[str, str]]:
    values = [
        json.dumps(text)
        for text in NUMERIC_STRINGS
        + NON_NUMERIC_STRINGS
        + ["true", "null", "{}", 'q"\\', "5:", "😀" * 20]
    ]
    values += [
        "null",
        "true",
        "false",
        "NaN",
        "Infinity",
        "-Infinity",
        "1e999",
        "-0",
        "1E+2",
        "-7.9",
        "9" * 400,
    ]
    values += [
        "[1]",
        "[]",
        '{"a": 1, "a": null}',
        "2147483647.5",
        "2147483648",
        '"-2147483648"',
        json.dumps("x" * 21),
    ]
    fields = list(fields)
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        index = rng.randrange(len(fields))
        name, value = fields[index]
        escaped = name if name[0] == "\\" else f"\\u{ord(name[0]):04x}{name[1:]}"
        fields[index : index + 1] = rng.choice(
            [[(name, rng.choice(values))]] * 6
            + [
                [],
                [(name.swapcase(), value)],
                [(escaped, value)],
                [(name, "null"), (name, value)],
            ]
            + [
                [(name, value), (name, rng.choice(values))],
                [(name, value), ("extra", rng.choice(values))],
            ]
        )
    return fields


def _corrupt_json_text(rng: random.Random, text: str) -> str:
    invalid_texts = [
        "",
        "null",
        "5",
        '"{}"',
        f"[{text}]",
        text[:-9],
        text + " x",
        text + text,
        f"{text},{text}",
        text + "]",
    ]
    invalid_texts += [
        text + ',{"end of text":"reached"}]',
        text.replace('"', "'"),
        "﻿" + text,
        text[:-1] + ",}",
        " " + text,
    ]
    invalid_fields = [
        '"a": 01',
        '"a": +1',
        '"a": .5',
        '"a": 1.',
        '"a": -NaN',
        '"a": +INF',
        '"a": "\t"',
        '"a": "\\x"',
        "5: 5",
    ]
    invalid_texts += [
        f"{text[:-1]}, {field}}}"
        for field in [
            *invalid_fields,
            '"a": nan',
            '"a": True',
            "null: 1",
            '"a": 1 2',
            '"a": "b""c"',
        ]
    ]
    return rng.choice(
        [text] * 5
        + [f" \n{text.replace(', "', ' ,\r\n\t"')}\n", "{}", rng.choice(invalid_texts)]
    )


def _generate_feature_fields(rng: random.Random) -> list[tuple[str, str]]:
    return _corrupt_fields(
        rng,
        [(name, repr(round(rng.uniform(0, 900), 3))) for name in MODEL_FEATURE_NAMES],
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(1500):
        record = [
            ("source_ip", '"1.1.1.1"'),
            ("destination_ip", '" ::1"'),
            ("source_port", "1"),
            ("protocol", '"UDP"'),
        ]
        record += [
            ("destination_port", "80"),
            ("flow_duration", rng.choice(["0", "0.002", "3"])),
            ("packet_count", "2"),
        ]
        record += [
            ("prediction", rng.choice(['"Normal"', '"ddos"', '" DDoS"'])),
            ("confidence", "0.5"),
        ]
        record += [
            ("risk_level", rng.choice(['"LOW"', '"High"'])),
            ("source_type", '"claimed"'),
        ]
        endpoint = rng.choice(
            ["predict", "analyze", "analyze", "traffic", "traffic", "Predict"]
        )
        features = [] if endpoint == "traffic" else _generate_feature_fields(rng)
        feature_layouts = [
            features,
            [("features", _format_json_object(features))],
            [*features, ("features", rng.choice(["5", '"{}"']))],
        ]
        body = _corrupt_json_text(
            rng,
            _format_json_object(
                _corrupt_fields(rng, record) + rng.choice(feature_layouts)
            ),
        )
        row = {
            "request_id": index,
            "received_at": timestamp_at(rng.random()),
            "endpoint": endpoint,
            "body": body,
        }
        rows += [row | {"body": None} if index % 97 == 0 else row] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _generate_audit_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str:
        features = rng.choice(
            [_format_json_object(_generate_feature_fields(rng))] * 9 + ["null", "[]"]
        )
        prediction = rng.choice(['"DDoS"', '"Normal"', '"normal"', "null", "1"])
        return _corrupt_json_text(
            rng,
            _format_json_object([("prediction", prediction), ("features", features)]),
        )

    return [{"line_id": index, "line_text": random_line()} for index in range(400)]


def _generate_traffic_records(rng: random.Random) -> list[dict]:
    return [
        {
            "id": 7 * index,
            "created_at": timestamp_at(
                rng.choice(
                    [
                        rng.randrange(0, 1500, 30),
                        rng.randrange(8) + 0.000001,
                        rng.randrange(10**6),
                    ]
                )
            ),
            "source_ip": rng.choice(
                ["10.0.0.2", 'é\n "', f"5.5.5.{rng.randrange(15)}", f"6.6.{index}.1"]
            ),
            "destination_ip": (
                ADDRESSES[index % len(ADDRESSES)] if index % 3 else "10.0.0.20"
            ),
            "source_port": rng.choice([None, 1]),
            "protocol": rng.choice([None, "TCP", "tcp", "udp", ',"confidence":"NaN"']),
            "flow_duration": rng.choice([None, 0.1, 1e-7, -INF]),
            "packet_count": rng.choice([None, 0, 30_000, 2 * 10**9]),
            "prediction": rng.choice(["DDoS", "ddos", " DDoS", "Normal", "NORMAL", ""]),
            "risk_level": rng.choice(["HIGH", "high", "LOW", "", " LOW", "severe"]),
            "confidence": rng.choice([None, NAN, 0.9, 0.8999, INF]),
            "source_type": rng.choice(
                [None, "live", "Wi-Fi test", "SAMPLE", "benchmark", "other"]
            ),
        }
        for index in range(700)
    ]


def _generate_alerts(rng: random.Random, records: list[dict]) -> list[dict]:
    return [
        {
            "id": 2 * index,
            "created_at": record["created_at"]
            + (
                timestamp_at(rng.choice([-0.000001, 0, 1, 2, 2.000001, 600]))
                - timestamp_at(0)
            ),
            "alert_type": "DDoS",
            "risk_level": rng.choice(["HIGH", "high", "LOW"]),
            "message": rng.choice(
                ["", "Débit élevé", "debit", "97% load", "70 flows", "two\nlines"]
            ),
            "source_ip": rng.choice([None] + [record["source_ip"]] * 5),
            "destination_ip": rng.choice([None] + [record["destination_ip"]] * 5),
            "status": rng.choice(["NEW", "NEW", "new", "ACKNOWLEDGED", "RESOLVED", ""]),
        }
        for index, record in enumerate(records[:300])
    ]


def _generate_alert_updates(rng: random.Random) -> list[dict]:
    statuses = [
        "NEW",
        "ACKNOWLEDGED",
        "RESOLVED",
        "RESOLVED",
        "\tresolved ",
        "new\n",
        None,
        "",
        "CLOSED",
        "RE SOLVED",
    ]
    rows = []
    for index in range(900):
        row = {
            "update_id": index,
            "alert_id": rng.choice(
                [300, 300, 301, rng.randrange(620), rng.randrange(620)]
            ),
            "requested_at": timestamp_at(
                rng.choice([-100, 500, 500, rng.randrange(10**6) + 0.5])
            ),
            "status": rng.choice(statuses),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def random_tree(
    rng: random.Random, tree_no: int, depth: int, right_skewed: bool = False
) -> list[dict]:
    """Generate the nodes of a random decision tree. With ``right_skewed``, every left child is a leaf."""
    nodes = []

    def build_subtree(level: int, is_leaf: bool) -> int:
        node_id = 100_000 * tree_no - len(nodes)
        normal_count, ddos_count = rng.choice(
            [
                (1, 1),
                (0, 3),
                (159, 1),
                (3, 29),
                (rng.randrange(1, 50), rng.randrange(50)),
            ]
        )
        node = {
            "node_id": node_id,
            "tree_no": tree_no,
            "node_depth": level,
            "normal_count": normal_count,
            "ddos_count": ddos_count,
        }
        nodes.append(node)
        if is_leaf or level == depth:
            node |= {
                "feature_no": 0,
                "threshold": 0.0,
                "left_id": node_id,
                "right_id": node_id,
            }
        else:
            threshold = (
                level - 5.0 if right_skewed else rng.choice([0.0, 0.5, 60.25, 400.125])
            )
            node |= {"feature_no": rng.randrange(1, 21), "threshold": threshold}
            node |= {
                "left_id": build_subtree(level + 1, right_skewed),
                "right_id": build_subtree(level + 1, False),
            }
        return node_id

    build_subtree(0, False)
    return nodes


def _generate_attack_periods() -> list[dict]:
    periods = [
        ("10.0.0.20", 100, 900, "SYN Flood"),
        ("10.0.0.20", 100, 900, "SYN Flood"),
        ("10.0.0.20", 850, 1_300, "UDP Flood"),
        ("0.0.0.0", 2_000, 2_061, "ICMP Flood"),
        ("2.2.2.2", -(10**8), 10**8, "HTTP Flood"),
        ("7.7.7.7", 500, 500, "UDP Flood"),
        ("7.7.7.7", 530, 510, "UDP Flood"),
        ("nowhere", 0, 9_000, "UDP Flood"),
    ]
    return [
        {
            "period_id": index,
            "target_ip": target,
            "started_at": timestamp_at(start),
            "ended_at": timestamp_at(end),
            "attack_type": attack_type,
        }
        for index, (target, start, end, attack_type) in enumerate(periods)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all thirteen edge-case tables and return the directory path."""
    rng = random.Random(7)
    records = _generate_traffic_records(rng)
    return write_tables(
        data_dir,
        packets=_packets(rng),
        capture_frames=_generate_frames(rng),
        flow_snapshots=_generate_snapshots(rng),
        flow_csv_lines=_generate_csv_lines(rng),
        labeled_flows=_generate_labeled_flows(rng),
        api_requests=_generate_requests(rng),
        audit_lines=_generate_audit_lines(rng),
        traffic_records=records,
        alerts=_generate_alerts(rng, records),
        alert_updates=_generate_alert_updates(rng),
        attack_periods=_generate_attack_periods(),
        monitored_subnets=[
            {"setting_id": index, "subnet_list": text}
            for index, text in enumerate(SUBNET_LISTS)
        ],
        model_nodes=[
            node
            for tree_no, depth in enumerate([5, 0, 3, 4, 2])
            for node in random_tree(rng, tree_no, depth)
        ],
    )
