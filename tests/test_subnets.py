"""Test subnet parsing and membership against Python's ``ipaddress``."""

import ipaddress
import random
from collections import Counter

import pytest

from floodsift.errors import UnusableInput
from floodsift.operators import subnets
from floodsift.plans import flows
from tests.support.awkward import ADDRESSES
from tests.support.compare import assert_rows_equal
from tests.support.plain_flows import (
    parse_address,
    build_flows,
    parse_network,
    find_containing_networks,
    load_networks,
    load_packets,
)
from tests.support.tables import read_rows, write_tables


def expected_entries(data_dir: str) -> list[dict]:
    entries = []
    for row in read_rows(data_dir, "monitored_subnets"):
        for position, entry in enumerate(
            map(str.strip, (row["subnet_list"] or "").split(",")), 1
        ):
            network = parse_network(entry)
            if entry:
                entries.append(
                    {
                        "setting_id": row["setting_id"],
                        "position": position,
                        "entry": entry,
                        "is_valid": bool(network),
                    }
                    | {
                        "family": network and network.version,
                        "prefix_length": network and network.prefixlen,
                    }
                    | {
                        "first_hex": network and network[0].packed.hex(),
                        "last_hex": network and network[-1].packed.hex(),
                    }
                )
    return entries


def expected_destinations(data_dir: str) -> list[dict]:
    networks = load_networks(data_dir)
    return [
        {
            "destination_ip": ip,
            "family": getattr(parse_address(ip), "version", None),
            "inbound": int(bool(find_containing_networks(ip, networks))),
            "record_count": count,
        }
        for ip, count in Counter(
            row["destination_ip"] for row in read_rows(data_dir, "traffic_records")
        ).items()
    ]


def test_parse_subnets(spark, data_dir):
    assert_rows_equal(flows.parse_subnets(spark, data_dir), expected_entries(data_dir))


def test_inbound_addresses(spark, data_dir):
    assert_rows_equal(
        flows.inbound_addresses(spark, data_dir), expected_destinations(data_dir)
    )


@pytest.mark.parametrize(
    "subnet_list", [None, "nothing valid", "0.0.0.0/0", "::/0", "0.0.0.0/0.0.0.0"]
)
def test_missing_invalid_and_zero_prefix_subnets(spark, tmp_path, subnet_list):
    data_dir = write_tables(
        tmp_path,
        monitored_subnets=[{"setting_id": 1, "subnet_list": subnet_list}],
        traffic_records=[{"destination_ip": ip} for ip in ADDRESSES],
    )
    assert_rows_equal(
        flows.inbound_addresses(spark, data_dir), expected_destinations(data_dir)
    )


def test_subnet_boundaries_and_mutated_addresses(spark, tmp_path):
    rng = random.Random(3)
    networks = [
        ipaddress.ip_network((rng.getrandbits(32), length), strict=False)
        for length in range(6, 33)
    ]
    networks += [
        ipaddress.IPv6Network((rng.getrandbits(128), length), strict=False)
        for length in range(6, 129)
    ]
    ip_strings = [
        str(address)
        for network in networks
        for address in (network[0] - 1, network[0], network[-1], network[-1] + 1)
    ]
    for ip in rng.choices(ip_strings + ADDRESSES * 10, k=3000):
        offset = rng.randrange(len(ip) + 1)
        ip_strings.append(
            ip[:offset]
            + rng.choice([":", "::", ".", "0", "F", "g", ":1", ""])
            + ip[offset + rng.randrange(2) :]
        )
    entries = [
        f"{network[-1]}/{network.prefixlen}" for network in networks
    ] + ip_strings[-500:]
    data_dir = write_tables(
        tmp_path,
        monitored_subnets=[{"setting_id": 1, "subnet_list": ",".join(entries)}],
        traffic_records=[{"destination_ip": ip} for ip in ip_strings],
    )
    assert_rows_equal(flows.parse_subnets(spark, data_dir), expected_entries(data_dir))
    assert_rows_equal(
        flows.inbound_addresses(spark, data_dir), expected_destinations(data_dir)
    )


def expected_traffic(data_dir: str) -> list[dict]:
    networks = load_networks(data_dir)
    columns = [
        f"{direction}_{metric}"
        for direction in ("inbound", "outbound")
        for metric in ("flows", "packets", "bytes")
    ]
    totals = {network: dict.fromkeys(columns, 0) for network in networks}
    for flow in build_flows(load_packets(data_dir)):
        destination_networks = find_containing_networks(
            flow["destination_ip"], networks
        )
        for direction, matched_networks in {
            "inbound": destination_networks,
            "outbound": find_containing_networks(flow["source_ip"], networks)
            - destination_networks,
        }.items():
            for network in matched_networks:
                for metric, value in {
                    "flows": 1,
                    "packets": flow["packet_count"],
                    "bytes": flow["total_bytes"],
                }.items():
                    totals[network][f"{direction}_{metric}"] += value
    return [
        {"first_hex": net[0].packed.hex(), "prefix_length": net.prefixlen} | sums
        for net, sums in totals.items()
    ]


def test_subnet_traffic(spark, data_dir):
    assert_rows_equal(flows.subnet_traffic(spark, data_dir), expected_traffic(data_dir))


def test_large_zone_table_is_joined_without_broadcast(spark, awkward, as_if_large):
    traffic_df = flows.subnet_traffic(spark, awkward)
    plan = traffic_df._jdf.queryExecution().executedPlan().toString()
    assert "Join [zone#" in plan and "BroadcastHashJoin [zone#" not in plan
    assert "FileScan" not in plan
    assert_rows_equal(traffic_df, expected_traffic(awkward))


def test_invalid_entries_are_skipped_with_a_warning(spark, awkward, caplog):
    assert len(flows.load_monitored_networks(spark, awkward).networks) == len(
        load_networks(awkward)
    )
    assert "10.0.0.0/33" in caplog.text


def test_rejects_too_many_subnet_entries(spark, awkward, monkeypatch):
    monkeypatch.setattr(subnets, "MAX_SUBNET_ENTRIES", 5)
    with pytest.raises(UnusableInput, match="more than 5 monitored subnet entries"):
        flows.load_monitored_networks(spark, awkward)
