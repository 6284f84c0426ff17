"""The membership filters of ``themetide.functions``, as the corpus operators use them."""

from themetide.functions.filters import MAX_CELLS, cells_for, key_filter, repeat_filter, with_match

__all__ = ["MAX_CELLS", "cells_for", "key_filter", "repeat_filter", "with_match"]
