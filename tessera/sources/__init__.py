"""Readers for landed inputs and writers for the stored tables."""

from tessera.sources.landed import LANDED_SCHEMAS, Landed, read_landed

__all__ = ["LANDED_SCHEMAS", "Landed", "read_landed"]
