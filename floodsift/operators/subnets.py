"""Parse monitored subnets and match IP addresses against them."""

import logging
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from floodsift.functions import addresses
from floodsift.functions.sql import constant_array, let, literal, to_aliased_columns
from floodsift.functions.text import trim_whitespace
from floodsift.operators.joins import Lookup, collect_at_most
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

MAX_SUBNET_ENTRIES = 100_000


def parse_subnets(settings: DataFrame) -> DataFrame:
    """Parse the comma-separated subnet lists into one row per entry, with the address range of each valid entry."""
    entries_df = (
        settings.selectExpr(
            "setting_id", "posexplode(split(subnet_list, ',')) AS (offset, piece)"
        )
        .selectExpr(
            "setting_id",
            "offset + 1 AS position",
            f"{trim_whitespace('piece')} AS entry",
        )
        .filter("entry != ''")
        .selectExpr("*", "split(entry, '/', 2) AS parts")
    )
    parsed_df = entries_df.selectExpr(
        "*",
        f"{addresses.address_to_hex('parts[0]')} AS digits",
        "get(parts, 1) AS suffix",
        f"lpad(conv({addresses.ipv4_to_hex('suffix')}, 16, 2), 32, '0') AS mask_bits",
        f"""CASE WHEN suffix IS NULL THEN 4 * length(digits)
                 WHEN suffix RLIKE {literal(r"^[0-9]+\z")} THEN try_cast(suffix AS INT)
                 WHEN length(digits) = 8 THEN {addresses.netmask_to_prefix_length("mask_bits")} END AS claimed_length""",
        "if(claimed_length <= 4 * length(digits), claimed_length, NULL) AS prefix_length",
    )
    lower_bound, upper_bound = (
        addresses.network_bound("digits", "prefix_length", is_upper)
        for is_upper in (False, True)
    )
    return parsed_df.selectExpr(
        "setting_id",
        "position",
        "entry",
        "prefix_length IS NOT NULL AS is_valid",
        f"if(is_valid, {addresses.family('digits')}, NULL) AS family",
        "prefix_length",
        f"translate({lower_bound}, 'ABCDEF', 'abcdef') AS first_hex",
        f"translate({upper_bound}, 'ABCDEF', 'abcdef') AS last_hex",
    )


def _bisect_bounds_expr(address: str, bounds: list[str]) -> str:
    """Build a binary search expression that counts the sorted bounds at or below an address (0 if it is invalid)."""
    bounds_array = constant_array(bounds, "STRING")
    steps = [1 << power for power in reversed(range(max(len(bounds).bit_length(), 1)))]
    step_expr = (
        f"if(get({bounds_array}, passed + step - 1) <= sort_key, passed + step, passed)"
    )
    return let(
        f"aggregate({literal(steps)}, 0, (passed, step) -> {step_expr})",
        digits=addresses.host_to_hex(address),
        sort_key=f"concat({addresses.family('digits')}, digits)",
    )


@dataclass(frozen=True, order=True)
class Network:
    """An IP address range. Bounds sort by family, then by address; ``stop`` is exclusive."""

    family: int
    first_hex: str
    prefix_length: int
    last_hex: str

    @property
    def start(self) -> str:
        return f"{self.family}{self.first_hex.upper()}"

    @property
    def stop(self) -> str:
        return f"{self.family}{self.last_hex.upper()}~"


@dataclass(frozen=True)
class MonitoredNetworks:
    """Valid networks, deduplicated and sorted. They are inlined in query plans as literals, so lookups need no join."""

    networks: tuple[Network, ...]

    @classmethod
    def from_settings(cls, settings: DataFrame) -> "MonitoredNetworks":
        """Read the settings table, skipping invalid entries with a warning."""
        entries = collect_at_most(
            parse_subnets(settings), MAX_SUBNET_ENTRIES, "monitored subnet entries"
        )
        invalid_entries = sorted({row.entry for row in entries if not row.is_valid})
        if invalid_entries:
            log.warning(
                "Skipping %d invalid subnet entries: %s",
                len(invalid_entries),
                ", ".join(invalid_entries),
            )
        valid_networks = {
            Network(row.family, row.first_hex, row.prefix_length, row.last_hex)
            for row in entries
            if row.is_valid
        }
        return cls(tuple(sorted(valid_networks)))

    @cached_property
    def outer_bounds(self) -> list[str]:
        """Alternating start and stop bounds of the networks that are not nested in another network."""
        bounds = []
        for network in self.networks:
            if not bounds or network.start > bounds[-1]:
                bounds += [network.start, network.stop]
        return bounds

    def inbound(self, address: str) -> str:
        """Build an expression that is 1 if the address is in a monitored network, and 0 otherwise."""
        return f"{_bisect_bounds_expr(address, self.outer_bounds)} % 2"


def classify_destination_addresses(
    records: DataFrame, monitored: MonitoredNetworks
) -> DataFrame:
    """Return each destination IP with its address family, whether it is monitored, and its record count."""
    destinations_df = records.groupBy("destination_ip").agg(
        *to_aliased_columns(record_count="count(*)")
    )
    return destinations_df.selectExpr(
        "destination_ip",
        f"{let(addresses.family('digits'), digits=addresses.host_to_hex('destination_ip'))} AS family",
        f"{monitored.inbound('destination_ip')} AS inbound",
        "record_count",
    )


def aggregate_subnet_traffic(
    flows: DataFrame, monitored: MonitoredNetworks
) -> DataFrame:
    """Aggregate inbound and outbound flows, packets and bytes for each monitored network.

    Network bounds partition the address space into zones whose addresses all belong to the same networks.
    Flows are pre-aggregated by zone pair before being joined to networks. Networks nest at most 129
    levels deep, which bounds the size of the zone-to-network lookup table.
    """
    bounds = sorted(
        {
            bound
            for network in monitored.networks
            for bound in (network.start, network.stop)
        }
    )
    networks_df = create_local_dataframe(
        flows.sparkSession,
        [
            (
                net.first_hex,
                net.prefix_length,
                bisect_right(bounds, net.start),
                bisect_right(bounds, net.stop) - 1,
            )
            for net in monitored.networks
        ],
        "first_hex STRING, prefix_length INT, first_zone INT, last_zone INT",
    )
    zone_exprs = {
        f"{endpoint}_zone": _bisect_bounds_expr(f"{endpoint}_ip", bounds)
        for endpoint in ("source", "destination")
    }
    metrics = {
        "flows": "count(*)",
        "packets": "sum(packet_count)",
        "bytes": "sum(total_bytes)",
    }
    networks_by_zone = Lookup(
        networks_df.selectExpr("*", "explode(sequence(first_zone, last_zone)) AS zone"),
        stored=True,
    )
    zone_traffic_df = (
        flows.groupBy(*to_aliased_columns(**zone_exprs))
        .agg(*to_aliased_columns(**metrics))
        .selectExpr(
            "*",
            "stack(2, 'inbound', destination_zone, 'outbound', source_zone) AS (way, zone)",
        )
    )
    if not networks_by_zone.is_small:
        # A salted join first scans for hot keys, so materialize to avoid recomputing the flows.
        zone_traffic_df = materialize(zone_traffic_df)
    network_traffic_df = networks_by_zone.join(
        zone_traffic_df, ["zone"], spread_by="source_zone, destination_zone"
    ).filter("way = 'inbound' OR destination_zone NOT BETWEEN first_zone AND last_zone")
    agg_exprs = {
        f"{direction}_{metric}": f"sum(if(way = '{direction}', {metric}, 0))"
        for direction in ("inbound", "outbound")
        for metric in metrics
    }
    with_idle_networks_df = network_traffic_df.unionByName(
        networks_df, allowMissingColumns=True
    )
    return with_idle_networks_df.groupBy("first_hex", "prefix_length").agg(
        *to_aliased_columns(**agg_exprs)
    )
