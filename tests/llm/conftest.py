from tests.conftest import spark as spark
