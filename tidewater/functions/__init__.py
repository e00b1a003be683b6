"""Column expressions shared by the operators. All of them are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tidewater.functions.bytes import be_int64, utf8_text
from tidewater.functions.json import typed_members
from tidewater.functions.text import glob_regex, has_glob, split_fields

__all__ = [
    "be_int64",
    "glob_regex",
    "has_glob",
    "split_fields",
    "typed_members",
    "utf8_text",
]
