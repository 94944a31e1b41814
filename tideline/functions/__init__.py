"""Column expressions shared by the operators: all JVM-side, inside whole-stage codegen."""
from tideline.functions.render import render_join_pair, render_reading, with_label
from tideline.functions.text import split_on_spaces, strip_one_cr

__all__ = [
    "render_join_pair",
    "render_reading",
    "with_label",
    "split_on_spaces",
    "strip_one_cr",
]
