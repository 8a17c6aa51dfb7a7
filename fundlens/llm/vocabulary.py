"""Numbering the words of a run of texts."""

from __future__ import annotations

import re

import numpy as np
from pyspark import TaskContext

class Vocabulary(dict):
    """Words, each with its number in the order of first appearance."""

    def __missing__(self, word) -> int:
        number = self[word] = len(self)
        return number

    def numbers(self, pattern: re.Pattern, text: str | bytes) -> np.ndarray:
        """The numbers of all words that ``pattern`` finds in a text."""
        words = pattern.findall(text)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def shard_numbers():
    """Numbers for the shards that a task makes: different in all tasks, and the same when a task is run again."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))
