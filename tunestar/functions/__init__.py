"""Shared column expressions (all JVM-side built-ins unless stated)."""

from tunestar.functions.expressions import *
