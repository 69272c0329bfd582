"""Column-expression helpers shared by the operators (all JVM-side)."""

from ebbflow.functions.text import split_tokens
from ebbflow.functions.time import (day_of_seconds, day_of_millis,
                                    floor_to, is_exactly)

__all__ = ["split_tokens", "day_of_seconds", "day_of_millis", "floor_to",
           "is_exactly"]
