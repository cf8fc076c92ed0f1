"""Column expressions for IPv4 addresses in dotted-decimal notation."""

from __future__ import annotations

from ipaddress import IPv4Network

from pyspark.sql import Column
from pyspark.sql import functions as F

# CIDR blocks that no payment should originate from, mapped to their category.
_UNROUTABLE_NETWORKS = {
    "10.0.0.0/8": "private",
    "172.16.0.0/12": "private",
    "192.168.0.0/16": "private",
    "127.0.0.0/8": "loopback",
    "169.254.0.0/16": "link_local",
    "0.0.0.0/8": "out_of_range",
    "224.0.0.0/3": "out_of_range",
}

_OCTET_PATTERN = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def ip_number(address: Column) -> Column:
    """Convert an address to its unsigned 32-bit value, or null unless it has four decimal octets of at most 255."""
    octets = F.split(address, r"\.").cast("array<bigint>")
    return F.when(
        address.rlike(_IPV4_PATTERN),
        F.aggregate(
            octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
        ),
    )


def classify_ip(address: Column, address_int: Column) -> Column:
    """Classify an address as missing, malformed, private, loopback, link_local, out_of_range or public.

    ``address_int`` is the result of :func:`ip_number`, passed as a separate column so the address is parsed only once.
    """
    category = F.when(address.isNull() | (address == ""), "missing").when(
        address_int.isNull(), "malformed"
    )
    for cidr, name in _UNROUTABLE_NETWORKS.items():
        network = IPv4Network(cidr)
        category = category.when(
            address_int.between(int(network[0]), int(network[-1])), name
        )
    return category.when((address_int % 256).isin(0, 255), "out_of_range").otherwise(
        "public"
    )
