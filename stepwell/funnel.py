"""The ordered steps of a funnel, and lookups between their positions, keys, labels and events."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class Step:
    """A funnel step: its completion event, key, display label and the effort to improve it (1 low to 3 high)."""

    event_name: str
    key: str
    label: str
    effort: int | None = None


@dataclass(frozen=True)
class Funnel:
    """An ordered sequence of steps, numbered from 1. Reaching the last step counts as activation.

    Lookups compile to array literals, so they need no join. They return null for values outside the funnel.
    """

    steps: tuple[Step, ...]

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("A funnel needs at least one step")
        if len(set(self.keys)) < self.last or len(set(self.event_names)) < self.last:
            raise ValueError("Step keys and event names must be unique within a funnel")

    @classmethod
    def of_events(cls, *event_names: str) -> "Funnel":
        """Create a funnel that uses each event name as the step's key and label."""
        return cls(tuple(Step(name, name, name) for name in event_names))

    @property
    def last(self) -> int:
        return len(self.steps)

    @property
    def orders(self) -> range:
        return range(1, self.last + 1)

    @property
    def keys(self) -> list[str]:
        return [step.key for step in self.steps]

    @property
    def event_names(self) -> list[str]:
        return [step.event_name for step in self.steps]

    def order_of_event(self, event_name: ColumnOrName) -> Column:
        return _position_or_null(self.event_names, event_name)

    def order_of_key(self, key: ColumnOrName) -> Column:
        return _position_or_null(self.keys, key)

    def key_at(self, order: ColumnOrName) -> Column:
        return F.get(F.lit(self.keys), column(order) - 1)

    def key_after(self, order: ColumnOrName) -> Column:
        return F.get(F.lit(self.keys), column(order))

    def label_at(self, order: ColumnOrName) -> Column:
        return F.get(F.lit([step.label for step in self.steps]), column(order) - 1)

    def effort_at(self, order: ColumnOrName) -> Column:
        return F.get(F.lit([step.effort for step in self.steps]), column(order) - 1)


def _position_or_null(values: list[str], target: ColumnOrName) -> Column:
    return F.nullif(F.array_position(F.lit(values), column(target)), F.lit(0)).cast(
        "int"
    )


# The standard merchant onboarding funnel: tracking event, step key, display label and effort to improve.
ONBOARDING = Funnel(
    (
        Step("Signup Completed", "signup", "Sign Up", 1),
        Step("Email Verified", "verify_email", "Verify Email", 1),
        Step("Store Details Added", "add_store_details", "Store Details", 2),
        Step("First Product Added", "add_first_product", "First Product", 2),
        Step("Payment Connected", "connect_payment", "Connect Payment", 3),
        Step("Store Launched", "store_launched", "Launched"),
    )
)
