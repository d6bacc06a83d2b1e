"""Running parts of a job as programs of their own.

A program is a separate Spark application with the master and settings of the
given session, and shares nothing with it but the folders it is told of.
``ClassifierProgram.java`` beside this module uses only Spark's JVM API and is
started from source by ``java`` (a JDK). It takes its tasks one by one, so that it
can start up, and train where it has executors of its own, while the session works.
Python commands are those of ``python -m smsguard``.

A standalone cluster gives the first application all cores for as long as it
runs, and a second one waits. The session therefore hands its executors back
while it waits for a program there, and asks for as many afterwards. Cached data is then
computed again; local checkpoints are lost.
"""

from __future__ import annotations

import os
import shlex
import subprocess
import sys
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pyspark
from pyspark.sql import SparkSession

JVM_PROGRAM = Path(__file__).with_name("ClassifierProgram.java")
TIMEOUT_SECONDS = 3600
# Settings that belong to one application alone.
_OWN = ("spark.app.", "spark.driver.host", "spark.driver.port", "spark.driver.extraJavaOptions",
        "spark.executor.id", "spark.submit.", "spark.ui.", "spark.sql.warehouse.dir", "spark.repl.")


def _settings(spark: SparkSession, name: str) -> dict[str, str]:
    settings = {k: v for k, v in spark.sparkContext.getConf().getAll() if not k.startswith(_OWN)}
    return settings | {"spark.app.name": name, "spark.ui.enabled": "false",
                       "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}


@contextmanager
def _room_for(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Leave a standalone cluster to the program with these settings."""
    shared = settings["spark.master"].startswith("spark://")
    # With dynamic allocation, idle executors go by themselves.
    if not shared or settings.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        yield
        return
    context = spark.sparkContext._jsc.sc()
    executors = context.getExecutorIds()
    context.killExecutors(executors)
    try:
        yield
    finally:
        context.requestExecutors(executors.size())


def _check(code: int, log: str) -> None:
    if code:
        raise RuntimeError(f"a program ended with {code}:\n{log[-4000:]}")


@contextmanager
def jvm_program(spark: SparkSession, timeout: float = TIMEOUT_SECONDS) -> Iterator[Callable[..., None]]:
    """Start the JVM program; the block gets a function that hands it a task.

    Tasks run in their order, beside what the session does in the block. The end of
    the block waits for them, for ``timeout`` seconds at most; one that fails or
    takes too long raises.
    """
    settings = _settings(spark, "classifier-program")
    jvm = spark.sparkContext._jvm
    home = Path(jvm.java.lang.System.getProperty("java.home"))
    jars = Path(os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent) / "jars"
    # The driver of this program only plans; the serial collector keeps its heap small.
    command = [str(home / "bin" / "java"), f"-Xmx{settings.get('spark.driver.memory', '1g')}", "-XX:+UseSerialGC",
               *jvm.org.apache.spark.launcher.JavaModuleOptions.defaultModuleOptions().split(),
               *(f"-D{k}={v}" for k, v in sorted(settings.items())), "-cp", f"{jars}/*", str(JVM_PROGRAM)]
    with tempfile.TemporaryFile("w+", encoding="utf-8", errors="replace") as log:
        program = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.DEVNULL, stderr=log,
                                   encoding="utf-8")

        def hand_over(*task: object) -> None:
            with suppress(BrokenPipeError):  # it has failed, which the end of the block reports
                program.stdin.write("".join(f"{x}\n" for x in task))
                program.stdin.flush()

        try:
            yield hand_over
            with _room_for(spark, settings):
                program.communicate(timeout=timeout)
        finally:
            program.kill()
            program.wait()
        log.seek(0)
        _check(program.returncode, log.read())


def run_jvm_program(spark: SparkSession, *tasks: object, timeout: float = TIMEOUT_SECONDS) -> None:
    """Run tasks of the JVM program; one that fails or takes too long raises."""
    with jvm_program(spark, timeout) as hand_over:
        hand_over(*tasks)


def run_command(spark: SparkSession, *arguments: str, timeout: float = TIMEOUT_SECONDS) -> None:
    """Run ``python -m smsguard`` with ``arguments``; a command that fails raises."""
    settings = _settings(spark, "smsguard")
    submit = shlex.join([x for k, v in sorted(settings.items()) for x in ("--conf", f"{k}={v}")] + ["pyspark-shell"])
    package = str(Path(__file__).parents[2])
    own = {"PYSPARK_SUBMIT_ARGS": submit,
           "PYTHONPATH": os.pathsep.join(filter(None, [package, os.environ.get("PYTHONPATH")]))}
    left_out = ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")
    env = {k: v for k, v in os.environ.items() if k not in left_out} | own
    with _room_for(spark, settings):
        done = subprocess.run([sys.executable, "-m", "smsguard", *arguments], capture_output=True, text=True,
                              timeout=timeout, check=False, env=env)
    _check(done.returncode, done.stderr)
