"""lodestar: relational, classifier and encrypted-transfer jobs as Spark DataFrame plans.

Sub-packages:

* ``functions``: column expressions shared by the jobs;
* ``sources``: readers and writers for delimited text, labelled lines,
  key-value text and file sets;
* ``operators``: reusable DataFrame operators (relational, label statistics,
  trees and forests, sampling, encryption, transfer checks, sketches);
* ``plans``: the jobs, each a function of a session and a table folder;
* ``streaming``: continuous versions of the jobs with checkpointed restart.
"""

__version__ = "0.1.0"
