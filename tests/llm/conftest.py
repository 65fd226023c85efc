import pickle
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
sys.modules["halfstar"] = None
for command in pickle.load(sys.stdin.buffer):
    pickle.loads(command)
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_bring_their_code():
    """Check that every task in a test module can be unpickled on an executor without halfstar."""
    commands = set()
    original_dumps = CloudPickleSerializer.dumps

    def dump_and_record(serializer, command):
        payload = original_dumps(serializer, command)
        # PySpark broadcasts large commands and then pickles the Broadcast handle, so skip it.
        if not isinstance(command, Broadcast):
            commands.add(payload)
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
        yield
    loader_args = [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT]
    subprocess.run(loader_args, input=pickle.dumps(commands), check=True)
