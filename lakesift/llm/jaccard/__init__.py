"""An exact Jaccard self-join on word shingles that uses the relations between sets to prune comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017):

- ``prefixes`` orders each set's shingles by rarity for prefix filtering: similar sets share a prefix shingle.
- ``index`` splits each shingle's posting list into blocks by set size, ordered by position, and skips the rest of
  a block from the first position that can no longer meet the threshold.
- ``tiles`` delta-encodes highly similar sets against a common base, and derives each set's overlaps from
  those computed for the base.
- ``join`` combines these to produce similar pairs, connected components and a deduplicated corpus.
"""
