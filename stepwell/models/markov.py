"""Launch probability from each event type, modeled as an absorbing Markov chain per channel.

A state's probability is the mean of its successors' probabilities, weighted by the flow to each. Self-loops only
delay absorption, so they are excluded from the flows. None of the steps below depend on the length of the walks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.funnel import Funnel
from stepwell.operators.sequences import transitions
from stepwell.workspace import spill

STATE_KEY = ["channel", "event_name"]
NEXT_STATE_KEY = ["channel", "next_name"]

# A dense matrix with this many states takes 128 MB. A sparse solve at the transition limit uses about as much memory.
MAX_MATRIX_STATES = 4000
MAX_TRANSITIONS_PER_TASK = 1_000_000

# A state is cheap to eliminate if its fill-in (in-degree * out-degree) is at most this value.
MAX_CHEAP_FILL_IN = 16

KRYLOV_VECTORS = 60
TOLERANCE = 1e-14


def compute_launch_probabilities(
    deliveries: DataFrame,
    funnel: Funnel,
    max_names: int = MAX_MATRIX_STATES,
    max_flows: int = MAX_TRANSITIONS_PER_TASK,
) -> DataFrame:
    """Return the transition count and the probability of reaching launch for each channel and event name.

    Transitions are counted in Spark, which reduces each channel to a matrix over its event names regardless of event
    volume. That matrix is solved directly. Channels with more than `max_names` event names first have their low-degree
    states eliminated with joins, which is exact. Elimination continues while they have more than `max_flows` flows.
    Any channel that still exceeds `max_names` is solved as a sparse system.
    """
    launch_event = funnel.steps[-1].event_name
    transition_counts = spill(transitions(deliveries, launch_event))
    flows = _drop_self_loops(transition_counts).selectExpr(
        *STATE_KEY, "next_name", "double(n) AS flow"
    )
    eliminated = []
    while (states := _states_to_eliminate(flows, max_names, max_flows)) is not None:
        flows, exit_probs = _eliminate(flows, states)
        eliminated.append(exit_probs)

    schema = "channel string, event_name string, launch_chance double"
    launch_probs = flows.groupBy("channel").applyInArrow(
        lambda group: _solve(group, launch_event, max_names), schema
    )
    for exit_probs in reversed(eliminated):
        launch_probs = spill(launch_probs)
        successors = exit_probs.join(
            launch_probs.withColumnRenamed("event_name", "next_name"),
            NEXT_STATE_KEY,
            "left",
        )
        next_prob = F.coalesce(
            "launch_chance",
            F.equal_null("next_name", F.lit(launch_event)).cast("double"),
        )
        launch_probs = launch_probs.union(
            successors.groupBy(*STATE_KEY).agg(
                F.least(F.sum(next_prob * F.col("share")), F.lit(1.0))
            )
        )
    return (
        transition_counts.groupBy(*STATE_KEY)
        .agg(F.sum("n").alias("n_transitions"))
        .join(launch_probs, STATE_KEY)
    )


def _drop_self_loops(flows: DataFrame) -> DataFrame:
    return flows.filter("NOT event_name <=> next_name")


def _states_to_eliminate(
    flows: DataFrame, max_names: int, max_flows: int
) -> DataFrame | None:
    """Select states in large channels with a lower elimination cost than all their neighbours, so none are adjacent."""
    sizes = flows.groupBy("channel").agg(
        F.count_distinct("event_name").alias("n_names"), F.count("*").alias("n_flows")
    )
    large_channels = sizes.filter(F.col("n_names") > max_names).withColumn(
        "too_large", F.col("n_flows") > max_flows
    )
    if large_channels.isEmpty():
        return None
    large_channel_flows = flows.join(large_channels, "channel", "left_semi")
    edges = large_channel_flows.selectExpr(
        "channel", "stack(2, event_name, next_name, 1, next_name, event_name, 0)"
    )
    edges = edges.toDF(*STATE_KEY, "next_name", "leaves")
    cost = F.expr(
        "struct(sum(leaves) * sum(1 - leaves) AS fill, xxhash64(event_name), event_name) AS cost"
    )
    costs = spill(
        edges.groupBy(*STATE_KEY)
        .agg(cost, F.max("leaves").alias("is_state"))
        .filter("is_state = 1")
    )
    neighbour_costs = edges.join(
        costs.selectExpr("channel", "event_name AS next_name", "cost AS rival"),
        NEXT_STATE_KEY,
    )
    candidates = costs.join(
        neighbour_costs.groupBy(*STATE_KEY).agg(F.min("rival").alias("rival")),
        STATE_KEY,
        "left",
    ).join(large_channels, "channel")
    selected = spill(
        candidates.filter(
            f"(rival IS NULL OR cost < rival) AND (too_large OR cost.fill <= {MAX_CHEAP_FILL_IN})"
        )
    )
    channel_flags = selected.groupBy("channel").agg(
        F.expr("max(too_large) OR 10 * count(*) >= max(n_names) AS worthwhile")
    )
    states = selected.join(
        channel_flags.filter("worthwhile"), "channel", "left_semi"
    ).select(*STATE_KEY)
    return None if states.isEmpty() else states


def _eliminate(flows: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reroute the inflow of `states` to their successors. Return the new flows and the states' exit probabilities."""
    outflows = flows.join(states, STATE_KEY, "left_semi")
    totals = outflows.groupBy(*STATE_KEY).agg(F.sum("flow").alias("total"))
    exit_probs = spill(
        outflows.join(totals, STATE_KEY).selectExpr(
            *STATE_KEY, "next_name", "flow / total AS share"
        )
    )
    second_hops = exit_probs.selectExpr(
        "channel", "event_name AS next_name", "next_name AS beyond", "share"
    )
    joined = flows.join(states, STATE_KEY, "left_anti").join(
        second_hops, NEXT_STATE_KEY, "left"
    )
    rerouted = joined.withColumn(
        "next_name", F.expr("if(share IS NULL, next_name, beyond)")
    )
    merged = (
        _drop_self_loops(rerouted)
        .groupBy(*STATE_KEY, "next_name")
        .agg(F.expr("sum(flow * coalesce(share, 1)) AS flow"))
    )
    return spill(merged), exit_probs


def _solve(flows: pa.Table, launch_event: str, max_names: int) -> pa.Table:
    names = pc.unique(flows["event_name"])
    n_states = len(names)
    states = pa.concat_arrays([names, pa.array([launch_event, None], names.type)])
    source, target = (
        pc.index_in(flows[column], states).to_numpy()
        for column in ("event_name", "next_name")
    )
    flow = flows["flow"].to_numpy()
    totals = np.bincount(source, flow, n_states)
    launch_flow = np.bincount(source, flow * (target == n_states), n_states)
    source, target, flow = (
        values[target < n_states] for values in (source, target, flow)
    )
    if n_states <= max_names:
        transition_matrix = np.zeros((n_states, n_states))
        transition_matrix[source, target] = flow / totals[source]
        launch_probs = _solve_absorption_probabilities(
            transition_matrix, launch_flow / totals
        )
    else:
        scale = np.sqrt(totals)
        weights = flow / scale[source] / scale[target]
        launch_probs = (
            _gmres(
                lambda x: x - np.bincount(source, weights * x[target], n_states),
                launch_flow / scale,
            )
            / scale
        )
    channel = pa.repeat(flows["channel"][0], n_states)
    return pa.table(
        {
            "channel": channel,
            "event_name": names,
            "launch_chance": launch_probs.clip(0, 1),
        }
    )


def _solve_absorption_probabilities(
    transition_matrix: np.ndarray, one_step_probs: np.ndarray
) -> np.ndarray:
    """Solve x = transition_matrix @ x + one_step_probs for states that can reach launch. All others are exactly 0."""
    can_reach = frontier = one_step_probs > 0
    while (frontier := ~can_reach & transition_matrix[:, frontier].any(axis=1)).any():
        can_reach = can_reach | frontier
    probs = np.zeros(len(one_step_probs))
    probs[can_reach] = np.linalg.solve(
        np.eye(can_reach.sum()) - transition_matrix[np.ix_(can_reach, can_reach)],
        one_step_probs[can_reach],
    )
    return probs


def _gmres(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve matvec(x) = rhs with restarted GMRES, to within rounding error.

    A state's inflow never exceeds its outflow, so the matrix is positive definite and each restart reduces the residual.
    """
    solution, prev_error = np.zeros(len(rhs)), np.inf
    while (
        error := np.linalg.norm(residual := rhs - matvec(solution))
    ) > TOLERANCE * np.linalg.norm(solution):
        if error >= prev_error:
            raise ArithmeticError(
                f"The launch chances stopped converging at a residual of {error:.1e}"
            )
        prev_error = error
        basis = np.zeros((KRYLOV_VECTORS + 1, len(rhs)))
        hessenberg = np.zeros((KRYLOV_VECTORS + 1, KRYLOV_VECTORS))
        basis[0] = residual / error
        for size in range(1, KRYLOV_VECTORS + 1):
            vector = matvec(basis[size - 1])
            for _ in range(2):
                projections = basis[:size] @ vector
                vector, hessenberg[:size, size - 1] = (
                    vector - projections @ basis[:size],
                    hessenberg[:size, size - 1] + projections,
                )
            hessenberg[size, size - 1] = norm = np.linalg.norm(vector)
            if norm < TOLERANCE:
                break
            basis[size] = vector / norm
        solution += (
            np.linalg.lstsq(hessenberg[: size + 1, :size], error * np.eye(size + 1)[0])[
                0
            ]
            @ basis[:size]
        )
    return solution
