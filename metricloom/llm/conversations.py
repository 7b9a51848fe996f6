"""Column mapping and input normalization for the chat turn tables used by the conversation operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metricloom.llm.frames import text_or_empty


@dataclass(frozen=True)
class ChatColumns:
    """Column names for a turn's conversation key (an integer), turn number, role and text."""

    key: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def read(
        self, turns: DataFrame, conversation_keys: DataFrame | None = None
    ) -> DataFrame:
        """Normalize turns to ``id``, ``turn``, ``role`` and ``text``. A null role or text becomes an empty string.

        Turns with a null key belong to no conversation and are dropped. Each key in ``conversation_keys`` adds a
        placeholder row with a null role, so conversations with no turns are still included.
        """
        key = col(self.key).cast("long").alias("id")
        turn = col(self.turn).cast("long").alias("turn")
        df = turns.select(
            key,
            turn,
            text_or_empty(self.role).alias("role"),
            text_or_empty(self.text).alias("text"),
        )
        if conversation_keys is not None:
            df = df.unionByName(conversation_keys.select(key), allowMissingColumns=True)
        return df.filter("id IS NOT NULL")
