"""Relational operators of the recommender: each maps DataFrames to a DataFrame.

Column conventions: ``user_id``, ``movie_id`` and ``rating`` for interaction
rows; ``src_id``, ``dst_id``, ``sim``, ``support`` for similarity edges;
``score`` and ``rank`` (from 1) for scored and ranked recommendations.
"""
