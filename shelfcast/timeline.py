"""Day boundaries of the training, validation and forecast periods."""

from dataclasses import dataclass

HORIZON = 28


@dataclass(frozen=True)
class Timeline:
    """A time-based split where days are 1-indexed and ``last_day`` is the last observed day.

    The final ``valid_days`` of history are held out to select the number of training rounds, and
    the ``horizon`` days after ``last_day`` are forecast.
    """

    last_day: int
    horizon: int = HORIZON
    valid_days: int = 28

    @property
    def end_day(self) -> int:
        return self.last_day + self.horizon

    @property
    def last_train_day(self) -> int:
        return self.last_day - self.valid_days

    def steps(self, block_days: int) -> list[int]:
        """Split the horizon into blocks of ``block_days`` and return each block's end offset in days."""
        return list(range(block_days, self.horizon + block_days, block_days))
