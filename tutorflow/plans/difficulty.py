"""How hard is each homework task, allowing for who tried it?"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.operators.dedup import asc, pick_per_key
from tutorflow.session import run_folder
from tutorflow.sources.tables import read_table


def first_tries(submissions: DataFrame) -> DataFrame:
    """(learner_id, task_code, solved): each learner's earliest graded submission of each task."""
    graded = (submissions.filter(F.col("verdict").isNotNull())
              .select("learner_id", "task_code", "submitted_ts", "submission_id", (F.col("verdict") == "accepted").alias("solved")))
    return (pick_per_key(graded, ["learner_id", "task_code"], asc("submitted_ts") + asc("submission_id"))
            .select("learner_id", "task_code", "solved"))


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def best_abilities(learner: np.ndarray, offset: np.ndarray, solved: np.ndarray, n: int) -> np.ndarray:
    """Abilities that fit each learner's tries best, given the difficulties ``offset`` of the tasks tried.

    Each learner's is the root of a rising function between plus and minus their number of tries:
    Newton steps, and halving of that range where a step leaves it."""
    most = np.bincount(learner, minlength=n).astype(float)
    low, high, ability = -most, most, np.zeros(n)
    for _ in range(100):
        p = chance(ability[learner] - offset)
        slope = np.bincount(learner, p - solved, n) + ability
        low, high = np.where(slope < 0, ability, low), np.where(slope > 0, ability, high)
        step = ability - slope / (np.bincount(learner, p * (1 - p), n) + 1)
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        if np.abs(step - ability).max(initial=0) < 1e-12:
            break
        ability = step
    return ability


def fit_per_task(tries: DataFrame, difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Misfit of ``difficulty`` with the best abilities for it, its gradient and its curvature per task.

    ``tries`` has a row per learner with arrays ``tasks`` (positions in ``difficulty``) and ``solved``."""
    def sums(batches):
        misfit, slope, curve = 0.0, np.zeros(len(difficulty)), np.zeros(len(difficulty))
        for batch in batches:
            tasks, n = batch.column("tasks"), batch.num_rows
            learner = np.repeat(np.arange(n), tasks.value_lengths().to_numpy())
            task = tasks.flatten().to_numpy()
            solved = batch.column("solved").flatten().to_numpy().astype(float)
            ability = best_abilities(learner, difficulty[task], solved, n)
            x = ability[learner] - difficulty[task]
            p = chance(x)
            weight = p * (1 - p)
            misfit += np.logaddexp(0, np.where(solved > 0, -x, x)).sum() + (ability ** 2).sum() / 2
            slope += np.bincount(task, solved - p, len(difficulty))
            curve += np.bincount(task, weight - weight ** 2 / (np.bincount(learner, weight, n) + 1)[learner], len(difficulty))
        yield pa.RecordBatch.from_pydict({"task": np.arange(-1, len(difficulty)), "slope": np.append(misfit, slope),
                                          "curve": np.append(0.0, curve)})

    found = (tries.mapInArrow(sums, "task bigint, slope double, curve double")
             .groupBy("task").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).orderBy("task").toPandas())
    if found.empty:
        return 0.0, difficulty, np.ones(len(difficulty))
    slope, curve = found["slope"].to_numpy(), found["curve"].to_numpy()
    return slope[0] + (difficulty ** 2).sum() / 2, slope[1:] + difficulty, curve[1:] + 1


def downhill(slope: np.ndarray, curve: np.ndarray, past: deque) -> np.ndarray:
    """The direction of the limited-memory quasi-Newton method from past (step, change of slope) pairs."""
    q, used = slope.copy(), []
    for s, y in reversed(past):
        a = s @ q / (s @ y)
        q -= a * y
        used.append(a)
    q /= curve
    for (s, y), a in zip(past, reversed(used)):
        q += s * (a - y @ q / (s @ y))
    return -q


def calibrated(tries: DataFrame, n_tasks: int, *, error: float = 5e-4, rounds: int = 200) -> np.ndarray:
    """Difficulties within ``error`` of those with the least misfit.

    Every round is one pass over the learners, each of whose abilities is
    solved for inside a task; only one number per task of the course catalogue
    travels.  The misfit curves upwards by 1 or more in every direction, so the
    length of its gradient bounds the distance to the minimum."""
    at = np.zeros(n_tasks)
    misfit, slope, curve = fit_per_task(tries, at)
    past: deque = deque(maxlen=20)
    for _ in range(rounds):
        if np.linalg.norm(slope) <= error:
            return at
        step = downhill(slope, curve, past)
        while True:
            new_misfit, new_slope, new_curve = fit_per_task(tries, at + step)
            # Near the minimum misfits differ by less than their rounding; a shorter gradient then counts.
            if new_misfit <= misfit + 1e-4 * (step @ slope) or np.linalg.norm(new_slope) < np.linalg.norm(slope) / 2:
                break
            step = step / 2
            if np.linalg.norm(step) < 1e-12:
                raise RuntimeError("the calibration can't get any closer to its minimum")
        if step @ (new_slope - slope) > 0:
            past.append((step, new_slope - slope))
        at, misfit, slope, curve = at + step, new_misfit, new_slope, new_curve
    raise RuntimeError(f"the calibration needs more than {rounds} rounds")


def task_difficulty(submissions: DataFrame) -> DataFrame:
    """Per task: first tries, solved ones, and the chance that an average learner solves it at first.

    A learner's chance rises with their ability and falls with the task's
    difficulty (a Rasch model with standard normal priors)."""
    spark = submissions.sparkSession
    path = run_folder(spark, "task_difficulty")
    first_tries(submissions).write.parquet(f"{path}/tries")
    tries = spark.read.schema("learner_id bigint, task_code string, solved boolean").parquet(f"{path}/tries")
    counts = tries.groupBy("task_code").agg(F.count("*").alias("n_tries"), F.count_if("solved").alias("n_solved"))
    codes = [row.task_code for row in counts.select("task_code").orderBy("task_code").collect()]
    places = spark.createDataFrame(list(zip(codes, range(len(codes)))), "task_code string, task int")
    (tries.join(F.broadcast(places), "task_code").withColumn("solved", F.col("solved").cast("int"))
     .groupBy("learner_id").agg(F.collect_list(F.struct("task", "solved")).alias("tries"))
     .select(F.col("tries.task").alias("tasks"), F.col("tries.solved").alias("solved"))
     .write.parquet(f"{path}/learners"))
    learners = spark.read.schema("tasks array<int>, solved array<int>").parquet(f"{path}/learners")
    chances = chance(-calibrated(learners, len(codes))).tolist()
    solve = spark.createDataFrame(list(zip(codes, chances)), "task_code string, solve_chance double")
    return counts.join(F.broadcast(solve), "task_code").select("task_code", "n_tries", "n_solved", "solve_chance")


def task_difficulty_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difficulty of every homework task that anyone has tried."""
    return task_difficulty(read_table(spark, base_dir, "submissions"))
