"""Fault injection: fail a job before a batch commits to verify that it recovers correctly."""


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test recovery."""


class FailOnce:
    """A ``Run.after_batch`` hook that fails once, halfway through the input.

    At that point the batch's outputs are written but its progress is not yet committed.
    """

    def __init__(self, batches: int):
        self.happened = False
        self._batch = batches // 2

    def __call__(self, batch_id: int) -> None:
        if batch_id == self._batch and not self.happened:
            self.happened = True
            raise InjectedFailure(
                f"drill: interrupted after the outputs of batch {batch_id}"
            )
