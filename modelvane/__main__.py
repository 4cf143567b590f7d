from modelvane.cli import main

raise SystemExit(main())
