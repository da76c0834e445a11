"""Preparing text corpora for language-model training: sharding, token counts, decontamination, packing, language and
toxicity scores, language-model scores, quality rules, removal of near and repeated text, near duplicates among embeddings,
aligned tokenizers and a manifest that vouches for every row.

The package stands alone: nothing else in the library imports it.
"""
