"""Operators that prepare a text corpus for training language models.

They filter (:mod:`.quality`, :mod:`.licences`, :mod:`.language_model`), deduplicate
(:mod:`.exact_dedup`, :mod:`.jaccard`), search (:mod:`.neighbours`) and package (:mod:`.mixing`,
:mod:`.bpe`, :mod:`.sharding`, :mod:`.warc`) documents. :mod:`.queries` runs each on a folder of
Parquet tables.

All operators treat null text as empty, return an empty table for empty input, and overwrite any
input column that has the same name as an added column. Nothing else in the library imports them.
"""

import sys

from regionlens.runtime.shipping import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])
