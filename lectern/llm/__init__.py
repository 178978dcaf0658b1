"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors with the tasks, so this
package needs to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
