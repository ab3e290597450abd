import os
import zipfile

from harrow.plans.shipping import _zip_package, copy_to_shared
from harrow.plans.workspace import checkpoint_root


def test_package_zip_is_copied_under_the_checkpoint_folder(spark, scratch):
    built = _zip_package(scratch)
    names = zipfile.ZipFile(built).namelist()
    assert "harrow/__init__.py" in names and "harrow/sources/tfrecord.py" in names
    shared = copy_to_shared(spark, built)
    root = checkpoint_root(spark)
    assert shared.startswith(root.rstrip("/"))
    local = shared[len("file:"):] if shared.startswith("file:") else shared
    assert os.path.getsize(local) == os.path.getsize(built)
