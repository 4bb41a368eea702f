"""Text corpus preparation for language model training: extract, filter, deduplicate, mix, shard and encode."""

from vigilake.session import register_module_by_value

register_module_by_value(__name__)
