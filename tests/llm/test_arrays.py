import subprocess
import sys


def test_needs_nothing_that_others_import():
    """A worker may load this module alone."""
    code = """
import pyarrow as pa
import topicgrid.llm
vars(pa).pop("compute", None)  # as if nothing else had loaded it
from topicgrid.llm.arrays import chunks, text_bytes
data, offsets = text_bytes(pa.array(["a b", None, "c"]))
assert data.tobytes() == b"a bc" and offsets.tolist() == [0, 3, 3, 4]
assert len(list(chunks(pa.record_batch({"text": ["a", None]})))) == 1
"""
    subprocess.run([sys.executable, "-c", code], check=True, env={"PYTHONPATH": ":".join(p for p in sys.path if p)})
