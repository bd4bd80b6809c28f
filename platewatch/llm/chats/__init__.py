"""Operators on conversation tables, with one row per turn and columns ``conv_id``, ``turn``, ``role`` and ``text``."""
