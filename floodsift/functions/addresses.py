"""Encode IPv4 and IPv6 addresses as fixed-width hex strings that preserve address sort order."""

from floodsift.functions.sql import let, literal
from floodsift.functions.text import trim_whitespace

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = "[0-9a-fA-F]{1,4}"
_GROUPS = f"{_GROUP}(?::{_GROUP}){{0,6}}"
_AT_MOST_SEVEN_GROUPS = "(?!(?::*+[^:]++){8})"
_IPV6 = (
    f"{_GROUP}(?::{_GROUP}){{7}}|{_AT_MOST_SEVEN_GROUPS}(?:{_GROUPS})?::(?:{_GROUPS})?"
)


def _full_match(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal('^(?:' + pattern + r')\z')}"


def _octets_to_hex(address: str) -> str:
    octets = (
        f"bigint(substring_index(substring_index({address}, '.', {count}), '.', -1))"
        for count in (4, 3, 2, 1)
    )
    address_int = " | ".join(
        f"shiftleft({octet}, {8 * index})" for index, octet in enumerate(octets)
    )
    return f"lpad(hex({address_int}), 8, '0')"


def _groups_to_hex(groups: str) -> str:
    return f"array_join(transform(split({groups}, ':'), part -> if(part = '', '', lpad(part, 4, '0'))), '')"


def _convert_ipv4_suffix(text: str) -> str:
    """Rewrite a trailing ``:a.b.c.d`` as two IPv6 groups."""
    as_groups = f"concat(regexp_extract({text}, '(?s)^(.*:)'), left(dotted, 4), ':', right(dotted, 4))"
    return let(
        f"coalesce({as_groups}, {text})",
        dotted=ipv4_to_hex(f"substring_index({text}, ':', -1)"),
    )


def ipv4_to_hex(text: str) -> str:
    """Convert a dotted-decimal IPv4 address without leading zeros to 8 uppercase hex digits, or null if invalid."""
    return f"if({_full_match(text, _IPV4)}, {_octets_to_hex(text)}, NULL)"


def ipv6_to_hex(text: str) -> str:
    """Convert an IPv6 address in any standard notation to 32 uppercase hex digits, or null if invalid."""
    expanded = let(
        "translate(concat(rpad(front, 32 - length(back), '0'), back), 'abcdef', 'ABCDEF')",
        front=_groups_to_hex("split_part(grouped, '::', 1)"),
        back=_groups_to_hex("split_part(grouped, '::', 2)"),
    )
    return let(
        f"if({_full_match('grouped', _IPV6)}, {expanded}, NULL)",
        grouped=_convert_ipv4_suffix(text),
    )


def address_to_hex(text: str) -> str:
    """Convert an IPv4 or IPv6 address to hex, or null if invalid."""
    return f"coalesce({ipv4_to_hex(text)}, {ipv6_to_hex(text)})"


def host_to_hex(text: str) -> str:
    """Like :func:`address_to_hex`, but trim whitespace and treat ``localhost`` as 127.0.0.1."""
    lenient = f"if({_full_match('bare', '(?i)localhost')}, '7F000001', {address_to_hex('bare')})"
    return f"coalesce({ipv4_to_hex(text)}, {let(lenient, bare=trim_whitespace(text))})"


def family(hex_address: str) -> str:
    """Return the IP version (4 or 6), or null if there is no address."""
    return f"CASE length({hex_address}) WHEN 8 THEN 4 WHEN 32 THEN 6 END"


def netmask_to_prefix_length(mask_bits: str) -> str:
    """Convert 32 binary digits to a prefix length, reading them as a netmask first and then as a wildcard mask."""
    return f"""CASE
        WHEN NOT contains({mask_bits}, '01') THEN length(replace({mask_bits}, '0'))
        WHEN NOT contains({mask_bits}, '10') THEN length(replace({mask_bits}, '1'))
    END"""


def network_bound(hex_address: str, prefix_length: str, highest: bool) -> str:
    """Return the lowest or highest address of the CIDR block containing the address."""
    prefix_nibbles = f"int({prefix_length} div 4)"
    boundary_nibble = f"int(conv(substring(concat({hex_address}, '0'), {prefix_nibbles} + 1, 1), 16, 10))"
    host_mask = f"shiftright(15, {prefix_length} % 4)"
    nibble, pad = (
        (f"{boundary_nibble} | {host_mask}", "F")
        if highest
        else (f"{boundary_nibble} & ~{host_mask}", "0")
    )
    return f"rpad(concat(left({hex_address}, {prefix_nibbles}), hex({nibble})), length({hex_address}), '{pad}')"
