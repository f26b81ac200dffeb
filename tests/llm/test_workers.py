"""Each worker caches one model at a time."""

import weakref

from tallyhouse.llm.workers import MemoCache, get_or_build_model


class UppercaseConverter:
    def __init__(self):
        self.words = MemoCache(self.shout)

    def shout(self, word):
        return word.upper()


def test_cached_model_is_reused_and_freed_before_next_build():
    model_ref = weakref.ref(get_or_build_model(UppercaseConverter))
    assert get_or_build_model(UppercaseConverter) is model_ref()
    assert get_or_build_model(lambda: model_ref() is None)
